"""Exact substring deduplication using a distributed sparse suffix array.

1. Sample about one in 150 suffixes by content, so identical windows contain the same sampled suffix at the same
   offset. Drop suffixes whose key (their leading bytes) is unique, since they cannot be part of a repeat.
2. Range-partition the suffixes by prefix into buckets of bounded size, using sampled splitters. Hot keys are
   salted to avoid skew, even when a single passage makes up a third of the corpus.
3. Sort each bucket with multikey quicksort and find repeated windows from the longest common prefixes.
4. Compare the keys at bucket boundaries. If a key spans multiple buckets, resample its distinct text segments
   more densely with longer keys and repeat these steps. In the third pass the key is the entire window, so any
   key that spans multiple buckets is itself a repeat.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.errors import SettingError
from tillroll.functions.columns import union_by_name
from tillroll.functions.joins import join_dimension, join_small_dimension
from tillroll.llm.documents import (
    prefiltered_join,
    select_valid_documents,
    split_by_id_bitmap,
)
from tillroll.llm.suffixes import find_repeat_extents, sample_suffixes
from tillroll.llm.texts import TextBlock, map_text_blocks
from tillroll.storage.scratch import Scratch, materialize

BUCKET_BYTES = 2**24
PIECE_BYTES = 2**16
SPLITTER_BYTES = 16
SUFFIXES_PER_SALT = 256
# Spark samples at most a million rows in total to compute range boundaries.
MAX_RANGES = 50_000
# Each bucket emits repeated spans and boundary segments. Only boundary segments populate the last three columns.
FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bucket": pa.int64(),
        "key": pa.binary(),
        "text": pa.binary(),
    }
)


def find_repeated_spans(
    docs: DataFrame, length: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document containing a repeated substring of ``length`` bytes.

    Spans are the sorted, maximal UTF-8 byte ranges covered by repeats, given as ``start`` and exclusive ``end``.
    All occurrences count, including the first, overlapping ones, and those in the same document or a duplicate row.
    Matches never cross document boundaries. ``bucket_bytes`` controls task memory and does not affect the result.
    """
    if length < 1:
        raise SettingError("A repeated string must be at least one byte long.")
    chunks = _pieces(select_valid_documents(docs), length)
    span_dfs = []
    with Scratch(docs.sparkSession) as scratch:
        for key_bytes in sorted({math.ceil(length / 4), length - length // 16, length}):
            with Scratch(docs.sparkSession) as sampling_scratch:
                suffixes = scratch.keep(
                    _find_shared_suffixes(chunks, length, key_bytes, sampling_scratch),
                    "zstd",
                )
            findings = scratch.keep(
                _partition_and_sort_suffixes(suffixes, length, key_bytes, bucket_bytes)
            )
            span_dfs.append(findings.where("bucket IS NULL"))

            boundary_segments = findings.where("bucket IS NOT NULL")
            crosses_buckets = (F.min("bucket") < F.max("bucket")).alias("is_cut")
            cross_bucket_keys = scratch.keep(
                boundary_segments.groupBy("key").agg(crosses_buckets).where("is_cut")
            )
            if cross_bucket_keys.isEmpty():
                break
            cross_bucket_segments = join_small_dimension(
                boundary_segments, cross_bucket_keys, "key", "left_semi"
            )
            if key_bytes == length:
                span_dfs.append(cross_bucket_segments)
            chunks = cross_bucket_segments.select(
                "doc_id", col("start").alias("origin"), "text"
            )
        return materialize(
            _merge_spans(
                union_by_name(df.select("doc_id", "start", "end") for df in span_dfs)
            )
        )


def remove_repeats(
    docs: DataFrame, length: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    ``kept`` holds each row's remaining bytes and is binary because a span may end inside a multibyte character.
    Nothing is removed from null, empty or short texts.
    """
    spans = find_repeated_spans(docs, length, bucket_bytes)
    valid_docs = select_valid_documents(docs).selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "binary(text) AS kept"
    )
    candidate_docs, unaffected_docs = split_by_id_bitmap(valid_docs, spans)
    gaps_sql = """zip_with(
        array_prepend(spans.end, 0L), array_append(spans.start, n_bytes),
        (after, upto) -> string(substring(kept, after + 1, upto - after)))"""
    remainder = expr(f"if(spans IS NULL, kept, binary(array_join({gaps_sql}, '')))")
    deduplicated_docs = candidate_docs.join(spans, "doc_id", "left").withColumn(
        "kept", remainder
    )
    all_docs = deduplicated_docs.unionByName(unaffected_docs, allowMissingColumns=True)
    return all_docs.selectExpr(
        "doc_id", "n_bytes", "coalesce(spans, array()) AS spans", "kept"
    )


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window of ``length`` bytes falls in exactly one chunk."""
    return (
        docs.selectExpr("doc_id", "binary(text) AS text")
        .where(F.length("text") >= length)
        .withColumn(
            "origin",
            expr(f"explode(sequence(0L, length(text) - {length}L, {PIECE_BYTES}L))"),
        )
        .withColumn(
            "text", expr(f"substring(text, origin + 1, {PIECE_BYTES + length - 1})")
        )
    )


def _find_shared_suffixes(
    chunks: DataFrame, length: int, key_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return sampled suffixes with non-unique keys, each with the left context (``lead``) where its windows start."""

    def sample_block(block: TextBlock) -> dict:
        sampled = sample_suffixes(block, length, key_bytes)
        return sampled | {
            name: column.take(sampled["text"]) for name, column in block.columns.items()
        }

    schema = "doc_id long, origin long, start int, position int, end int, key long"
    samples = scratch.keep(
        map_text_blocks(chunks, sample_block, schema, block_bytes=PIECE_BYTES)
    )
    duplicate_keys = scratch.keep(samples.groupBy("key").count().where("count > 1"))
    salt = expr(
        f"pmod(xxhash64(doc_id, origin, start), ceil(count / {SUFFIXES_PER_SALT}))"
    ).alias("salt")
    candidates_by_chunk = (
        join_dimension(
            samples, duplicate_keys, "key", spread_by=["doc_id", "origin", "start"]
        )
        .groupBy("doc_id", "origin")
        .agg(collect_set(struct("start", "position", "end", salt)).alias("places"))
    )
    return (
        prefiltered_join(chunks, scratch.keep(candidates_by_chunk), "origin")
        .select("doc_id", "origin", "text", inline("places"))
        .selectExpr(
            "doc_id",
            "salt",
            "origin + position AS position",
            "substring(text, start + 1, position - start) AS lead",
            "substring(text, position + 1, end - position) AS suffix",
        )
    )


def _partition_and_sort_suffixes(
    suffixes: DataFrame, length: int, key_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Range-partition the suffixes and search each bucket for repeats.

    A partition is normally one bucket. Oversized partitions are split into several, keeping equal keys adjacent.
    """
    rows_per_bucket = math.ceil(bucket_bytes / (2 * length - key_bytes))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_id, bucket in enumerate(
            _rebatch(batches, 2 * rows_per_bucket),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _search_bucket(bucket, bucket_id, length, key_bytes)

    num_partitions = min(MAX_RANGES, 1 + suffixes.count() // rows_per_bucket)
    return (
        suffixes.withColumn("key", xxhash64(substring("suffix", 1, key_bytes)))
        .withColumn("opening", substring("suffix", 1, min(key_bytes, SPLITTER_BYTES)))
        .repartitionByRange(num_partitions, "opening", "key", "salt")
        .sortWithinPartitions("key")
        .mapInArrow(search_partition, from_arrow_schema(FINDINGS_SCHEMA))
    )


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        full_batch_rows = len(table) - len(table) % batch_size
        yield from (
            table.slice(offset, batch_size)
            for offset in range(0, full_batch_rows, batch_size)
        )
        pending = table.slice(full_batch_rows).to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)


def _search_bucket(
    bucket: pa.Table, bucket_id: int, length: int, key_bytes: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = bucket["doc_id"].to_numpy()
    positions = bucket["position"].to_numpy()
    suffixes = bucket["suffix"].to_pylist()
    left_contexts = bucket["lead"].to_pylist()
    left, right = find_repeat_extents(suffixes, left_contexts, length)
    repeat_rows = np.flatnonzero(right)
    span_columns = [
        doc_ids[repeat_rows],
        (positions - left)[repeat_rows],
        (positions + right)[repeat_rows],
    ]
    yield pa.record_batch(
        [*span_columns, *[pa.nulls(len(repeat_rows))] * 3], schema=FINDINGS_SCHEMA
    )

    # Boundary keys may also occur in adjacent partitions or in adjacent buckets of this partition.
    keys = bucket["key"].to_numpy()
    range_keys = list(zip(bucket["opening"].to_pylist(), keys.tolist()))
    boundary_rows = np.flatnonzero(
        np.isin(keys, [min(range_keys)[1], max(range_keys)[1], keys[0], keys[-1]])
    )
    # Identical segments were already reported in full above, so later passes need only one copy.
    row_by_segment = {(left_contexts[row], suffixes[row]): row for row in boundary_rows}
    boundary_segments = [
        {
            "doc_id": doc_ids[row],
            "start": positions[row] - len(left_context),
            "end": positions[row] + len(suffix),
            "bucket": bucket_id,
            "key": suffix[:key_bytes],
            "text": left_context + suffix,
        }
        for (left_context, suffix), row in row_by_segment.items()
    ]
    yield pa.RecordBatch.from_pylist(boundary_segments, FINDINGS_SCHEMA)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > previous_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
