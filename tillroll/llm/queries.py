"""One-call entry points over a folder with ``documents.parquet``, ``benchmark.parquet`` and ``labels.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from tillroll.functions.joins import join_small_dimension
from tillroll.llm.decontamination import contamination_report
from tillroll.llm.documents import select_valid_documents, read_table
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.language_id import identify_languages, build_language_filters
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.mixing import plan_mix, assign_cyclic_weights, compute_word_counts
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.quality import score_quality, train_quality_model
from tillroll.llm.secret_scan import BASE_DETECTORS, DETECTORS, find_secrets
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.llm.token_counts import count_tokens, resolve_tokenizer_path

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain at least half of the five-word shingles of any benchmark item."""
    return contamination_report(
        read_table(spark, source_dir), read_table(spark, source_dir, "benchmark")
    )


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, source_dir), resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and marking the rest as held out."""
    docs = read_table(spark, source_dir)
    is_held_out = _hash_fold(4) == 2
    predictions = identify_languages(
        docs, build_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the licenses each document names explicitly, along with those detected from license notices.

    The score is the highest notice containment, 0.5 if only a license name is found, and 0 if neither is found.
    """
    return scan_licenses(read_table(spark, source_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, notices.label)), ',') AS labels",
        "coalesce(array_max(notices.containment), if(size(phrases) > 0, 0.5D, 0D)) AS score",
    )


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and select the highest ID in each group to keep."""
    return exact_duplicates(read_table(spark, source_dir))


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a hash of the remainder."""
    return remove_repeats(read_table(spark, source_dir), length=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    word_counts = compute_word_counts(read_table(spark, source_dir))
    mix_plan = plan_mix(word_counts, assign_cyclic_weights(word_counts, SOURCE_WEIGHTS))
    sampled_counts = mix_plan.passages.groupBy("doc_id").agg(
        F.sum("length").alias("taken")
    )
    return (
        join_small_dimension(word_counts, mix_plan.sources, "source")
        .join(sampled_counts, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source.name AS source",
        )
    )


def quality_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of labels and holding out the rest."""
    docs = read_table(spark, source_dir)
    is_held_out = _hash_fold(5) == 0
    train_labels = (
        read_table(spark, source_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scores = score_quality(docs, train_quality_model(docs, train_labels))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def minhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components using a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicates(read_table(spark, source_dir), threshold=0.85)


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``. Includes all assignments, access keys and hex strings, plus
    other credentials classified as live. Each document is treated as a repository and its source as the owner.
    An assignment's span covers the full match, from the variable name to the end of the value.
    """
    docs = read_table(spark, source_dir)
    kinds = [detector.kind for detector in DETECTORS]
    is_base = col("kind").isin([detector.kind for detector in BASE_DETECTORS])
    verdict = col("verdict")

    def format_spans(condition: Column) -> Column:
        detector_order = array_position(lit(kinds), col("kind"))
        start = when(is_base, col("match_start")).otherwise(col("start"))
        span = struct(
            start, detector_order, concat_ws(":", "kind", start, "end").alias("text")
        )
        return array_join(sort_array(collect_list(when(condition, span)))["text"], ",")

    secrets_by_doc = (
        find_secrets(docs, repository="doc_id", owner="source")
        .groupBy("doc_id")
        .agg(
            *(
                count_if(col("kind") == detector.kind).alias(f"n_{detector.kind}")
                for detector in BASE_DETECTORS
            ),
            format_spans(is_base).alias("base_sha256"),
            format_spans(is_base | (verdict == "live")).alias("spans"),
            count_if(verdict == "live").alias("n_live"),
            count_if(verdict == "example").alias("n_examples"),
        )
    )
    report = (
        select_valid_documents(docs)
        .select("doc_id")
        .join(secrets_by_doc, "doc_id", "left")
        .fillna(0)
        .fillna("")
    )
    return report.withColumn("base_sha256", sha2("base_sha256", 256))


QUERIES = {
    query.__name__: query
    for query in (
        benchmark_decontamination,
        token_counts,
        language_id,
        license_scan,
        exact_dedup,
        suffix_array_dedup,
        source_mix,
        quality_classifier,
        minhash_near_dedup,
        secret_scan,
    )
}


def _hash_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
