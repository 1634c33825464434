"""Detect secrets and classify them by how many repositories and owners share a value. Uses only Spark SQL functions.

Regex patterns find candidates. A value shared by many owners is treated as a copied example. A random-looking value
with few owners is probably a live credential, regardless of how often it occurs. Values are hashed during the
scan, so raw text and secrets are never shuffled or stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from tillroll.functions.columns import named_exprs
from tillroll.functions.joins import join_dimension
from tillroll.storage.scratch import Scratch, materialize


class Detector(NamedTuple):
    """A Java regex whose match ends with ``value_group``. Values of at least ``min_length`` characters are candidates."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
# The published formats of well-known credentials.
PROVIDER_DETECTORS = (
    Detector("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Detector("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Detector("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Detector("google", r"AIza[A-Za-z0-9_-]{35}"),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 8),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)",
        1,
        64,
    ),
)
DETECTORS = BASE_DETECTORS + PROVIDER_DETECTORS

# Matches plain numbers, code identifiers and values containing a placeholder marker.
PLACEHOLDER_PATTERN = r"^[0-9]*$|^[a-z_.-]*$|^[A-Z]*_[A-Z_]*$|(?i:example|sample|changeme|placeholder|dummy|your[_-]|xxxx)"
MIN_DISTINCT_CHARACTERS = 6


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
) -> DataFrame:
    """Return one row per candidate secret with ``doc_id``, ``kind``, ``start``, ``end``, ``value_sha256``,
    ``n_repositories``, ``n_owners``, ``verdict`` and ``match_start``.

    Matches are leftmost and non-overlapping within each kind. ``start`` and ``end`` (exclusive) are the value's
    code point offsets. The full match, including the variable name of an assignment, runs from ``match_start``
    to ``end``. The verdict is ``example`` if at least ``min_example_owners`` owners share the value, otherwise
    ``live`` if it looks random, otherwise ``placeholder``. ``repository`` and ``owner`` are column names; null
    counts as a distinct value in both. Null or empty text yields no candidates, and duplicate rows are ignored.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        col(repository).cast("string").alias("repository"),
        col(owner).cast("string").alias("owner"),
        col("text").cast("string").alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch:
        candidates = scratch.keep(_candidates(valid_docs, detectors))
        # Aggregate in stages to limit skew: each stage reduces a hot key's rows before the next shuffle.
        value_counts = (
            candidates.select("value_sha256", "owner", "repository")
            .distinct()
            .groupBy("value_sha256", "owner")
            .agg(*named_exprs(repositories="count(*)"))
            .groupBy("value_sha256")
            .agg(*named_exprs(n_repositories="sum(repositories)", n_owners="count(*)"))
        )
        verdict = when(col("n_owners") >= min_example_owners, "example").when(
            col("looks_random"), "live"
        )
        return materialize(
            join_dimension(
                candidates,
                scratch.keep(value_counts),
                "value_sha256",
                spread_by=["doc_id", "start"],
            )
            .withColumn("verdict", verdict.otherwise("placeholder"))
            .select(
                "doc_id",
                "kind",
                "start",
                "end",
                "value_sha256",
                "n_repositories",
                "n_owners",
                "verdict",
                "match_start",
            )
        )


def _candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Extract candidate secrets, computing offsets in linear time as a running sum of match and gap lengths."""
    match_window = Window.partitionBy("doc_id", "repository", "owner", "kind").orderBy(
        "number"
    )
    return (
        docs.select(
            "doc_id",
            "repository",
            "owner",
            inline(array(*map(_extract_matches, detectors))),
        )
        .filter("matches IS NOT NULL")
        .selectExpr(
            "*", "posexplode(arrays_zip(matches, secrets, gaps)) AS (number, found)"
        )
        .filter("found.matches IS NOT NULL")
        .select(
            "doc_id",
            "repository",
            "owner",
            "kind",
            "number",
            *named_exprs(
                advance="length(found.gaps) + length(found.matches)",
                width="length(found.secrets)",
                match_width="length(found.matches)",
                long_enough="length(found.secrets) >= min_length",
                value_sha256="sha2(found.secrets, 256)",
            ),
            _looks_random(col("found.secrets")).alias("looks_random"),
        )
        .repartition("doc_id")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", col("end") - col("width"))
        .withColumn("match_start", col("end") - col("match_width"))
        .filter("long_enough")
    )


def _extract_matches(detector: Detector) -> Column:
    """Extract a detector's matches, their values and the gaps between them. Return null after one scan if none match."""
    pattern = lit(detector.pattern)
    match_struct = struct(
        lit(detector.kind).alias("kind"),
        lit(detector.min_length).alias("min_length"),
        regexp_extract_all("text", pattern, 0).alias("matches"),
        regexp_extract_all("text", pattern, detector.value_group).alias("secrets"),
        split("text", detector.pattern).alias("gaps"),
    )
    return when(col("text").rlike(detector.pattern), match_struct)


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return has_enough_distinct_chars & ~value.rlike(PLACEHOLDER_PATTERN)
