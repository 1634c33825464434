"""From raw documents to a training mix: identify languages, deduplicate, decontaminate and mix the sources.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and preserves the input
columns; the last stage adds three more. Rows with a null ``doc_id`` are dropped, and empty input produces empty
output.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.documents import read_table
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.language_id import drop_unidentified, build_language_filters
from tillroll.llm.mixing import (
    apply_mix,
    plan_mix,
    assign_cyclic_weights,
    compute_word_counts,
)
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.session import build_session, default_settings
from tillroll.storage.location import Location
from tillroll.storage.scratch import Scratch, materialize, scratch_scope
from tillroll.storage.table import Table

SOURCE_WEIGHTS = (1, 2, 3)
# Arrow batches are held off-heap on the executors, once in the JVM and once in Python.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Use small Arrow batches during a stage call only, since a stage finishes its Python work before returning."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with default_settings(spark, SMALL_ARROW_BATCH_CONF):
            return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Build language filters from rows with a ``lang``, and drop texts with no letters or no matching language.

    Null and empty texts are dropped, but a null ``lang`` alone is allowed. Duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, build_language_filters(docs))


@in_small_batches
def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to one row per text, keeping the largest ``doc_id``. Ignores ASCII case and treats null as empty."""
    return drop_exact_duplicates(docs)


@in_small_batches
def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per connected component of near duplicates (five-word shingle Jaccard >= 0.8).

    Texts without words never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


@in_small_batches
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain at least half of a benchmark item.

    Empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3 to the input word count, returning one row per document and epoch.

    Null is its own source, texts without words are never sampled, and duplicate rows count as one document.
    """
    word_counts = compute_word_counts(docs)
    return apply_mix(
        docs, plan_mix(word_counts, assign_cyclic_weights(word_counts, SOURCE_WEIGHTS))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir)
    *filter_stages, (_, mix_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(mix_stage(spark, docs, sf_dir))


def run_and_persist(
    spark: SparkSession, sf_dir: str, target: str, resume: bool = False
) -> dict[str, Table]:
    """Like ``run``, but persist each stage's output as a table under ``target`` and return the tables by stage name.

    With ``resume``, the latest run continues after its last completed stage, so a job that failed late does not
    start over. Stale output left in later stages by an earlier run is never reused.
    """
    tables = {name: Table(Location(spark, target) / name) for name, _ in STAGES}
    num_started_runs = tables[STAGES[0][0]].versions.next_number()
    version = num_started_runs - 1 if resume and num_started_runs else num_started_runs
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if not tables[name].has(version):
            with scratch_scope(spark):
                tables[name].replace(stage(spark, docs, sf_dir), version)
        docs = tables[name].read()
    return tables


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line, and print each stage's row count and Parquet path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--target", required=True, help="folder for the results of the stages"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on with the latest run in the target"
    )
    args = parser.parse_args(argv)

    spark = spark or build_session("tillroll corpus pipeline")
    for name, table in run_and_persist(
        spark, args.source, args.target, args.resume
    ).items():
        print(name, table.read().count(), table.versions.latest_path(), sep="\t")


if __name__ == "__main__":
    main()
