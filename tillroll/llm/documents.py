"""Read documents, and join or filter them by id while shuffling only the candidate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

SIEVE_WORDS = 2**20


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def select_valid_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``columns`` cast to string, dropping rows with a null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *(col(name).cast("string").alias(name) for name in columns),
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select each non-null ``doc_id`` with its full row in a ``row`` struct, to avoid column name collisions."""
    valid_df = docs.filter(col("doc_id").isNotNull())
    return valid_df.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )


def split_by_id_bitmap(df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``doc_id`` may be in ``ids_df`` and definite non-matches.

    The ids are hashed into a bitmap of at most ``SIEVE_WORDS`` 64-bit words, regardless of their count, and only
    the bitmap is broadcast. A saturated bitmap gives more false positives, which costs time but not correctness.
    """
    word_index = pmod(xxhash64(shiftright("doc_id", 6)), lit(SIEVE_WORDS))
    bit_mask = expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = ids_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_set).select(df.columns), joined_df.filter(
        ~is_set
    ).select(df.columns)


def prefiltered_join(
    df: DataFrame, lookup_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Inner join on ``doc_id`` and ``extra_keys``, shuffling only the rows that pass the bitmap prefilter.

    ``lookup_df`` is read twice.
    """
    return split_by_id_bitmap(df, lookup_df)[0].join(lookup_df, ["doc_id", *extra_keys])


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id``, preserving all columns. ``excluded_df`` is read several times."""
    candidate_df, unmatched_df = split_by_id_bitmap(pack_rows(docs), excluded_df)
    return unmatched_df.unionByName(
        candidate_df.join(excluded_df, "doc_id", "left_anti")
    ).select("row.*")
