"""Mix data sources to target weights using Sainte-Lague apportionment of fixed-size blocks.

1. Each source gets a target size: its weighted share of the budget, capped at a maximum number of epochs.
2. Each block of the mix is a seat in the apportionment. Block ``k`` of a source has the quotient
   ``target / (2k + 1)``, and the blocks with the highest quotients are selected. Consecutively ranked blocks form a
   shard, so every shard has integer quotas close to the overall proportions.
3. Each source's documents are concatenated in seeded random order and split into blocks, which are consumed from
   the start. No document repeats until all have been used, and at most one per source is truncated.

Planning does not read the text, and sources, blocks and documents all stay distributed. Ranks and offsets are
range-partitioned running totals, so a source that dominates the corpus does not end up in a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    format_string,
    inline,
    lit,
    regexp_substr,
    struct,
    when,
    xxhash64,
)

from tillroll.errors import SettingError
from tillroll.functions.columns import named_exprs, number, collect_scalar
from tillroll.functions.running import with_running_totals, with_rank
from tillroll.llm.documents import select_valid_documents, pack_rows
from tillroll.llm.texts import NON_WHITESPACE, TextBlock, map_text_blocks
from tillroll.storage.scratch import materialize

MAX_BLOCK_SIZE = 2048
BLOCKS_PER_SOURCE = 2000
MAX_SMALL_BLOCKS = 2**20
BLOCKS_PER_SHARD = 4096
SEATS_PER_RUN = 256


class MixPlan(NamedTuple):
    """A data mixing plan. ``source`` is a struct with a ``name`` field, which makes it a null-safe join key."""

    sources: DataFrame
    """``source``, ``source_size`` and ``target``."""
    seats: DataFrame
    """``shard``, ``source`` and ``block`` of every block in the mix."""
    passages: DataFrame
    """Document spans in each block: ``doc_id``, document ``size``, ``epoch``, and span ``start`` and ``length``."""

    def quotas(self) -> DataFrame:
        """Count the ``blocks`` allocated to each source in each shard."""
        return self.seats.groupBy("shard", "source").agg(
            *named_exprs(blocks="count(*)")
        )


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size``, its word count when split on ASCII whitespace.

    A null or empty text has size 0. Duplicate rows count as one document.
    """

    def count_words(texts: TextBlock) -> dict:
        starts, _ = texts.word_spans(NON_WHITESPACE)
        return {**texts.columns, "size": texts.per_text(np.empty(0), starts).sizes}

    doc_sizes = map_text_blocks(
        select_valid_documents(docs, "source"),
        count_words,
        "doc_id long, source string, size long",
    )
    return materialize(
        doc_sizes.distinct().withColumn("source", struct(col("source").alias("name")))
    )


def assign_cyclic_weights(doc_sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``pattern`` round-robin in code-point order, nulls last."""
    ranked_sources = with_rank(
        doc_sizes.select("source").distinct(), [asc_nulls_last("source.name")], "place"
    )
    weight = lit(list(map(float, pattern)))[
        ((col("place") - 1) % len(pattern)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_size: int | None = None,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus size.

    ``doc_sizes`` has the schema returned by ``compute_word_counts``, with sizes in words or tokens.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight among
    the other sources. Sources that are empty or lack a positive weight get no blocks. Each allocation is within
    about one block of its target. The block size defaults to ``MAX_BLOCK_SIZE``, reduced to give the smallest
    source ``BLOCKS_PER_SOURCE`` blocks as far as a total of ``MAX_SMALL_BLOCKS`` allows.
    Ties between quotients are broken by source name, and the same seed gives the same plan on any cluster.
    """
    if share < 0 or max_epochs < 1:
        raise SettingError("A mix needs a share of at least 0 and at least one epoch.")
    sources = materialize(_compute_target_sizes(doc_sizes, weights, share, max_epochs))
    budget, min_target = collect_scalar(
        sources.filter("target > 0"),
        "struct(bigint(round(coalesce(sum(target), 0))), bigint(coalesce(min(target), 0)))",
    )
    block_size = block_size or min(
        MAX_BLOCK_SIZE,
        max(1, min_target // BLOCKS_PER_SOURCE, budget // MAX_SMALL_BLOCKS),
    )
    allocated_blocks = _apportion(sources, budget, round(budget / block_size))
    allocated_blocks = allocated_blocks.selectExpr(
        f"(place - 1) div {blocks_per_shard} AS shard", "source", "block"
    )
    # Force a sort-merge join: Spark cannot estimate the exploded row count and might broadcast this side.
    doc_spans = _split_into_blocks(doc_sizes, max_epochs, block_size, seed).hint(
        "merge"
    )
    return MixPlan(
        sources, allocated_blocks, allocated_blocks.join(doc_spans, ["source", "block"])
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Apply a plan sized in words, returning one row per selected document and epoch with all input columns.

    Adds ``epoch``, ``shard`` (where the occurrence starts) and ``taken`` (the number of words used), overwriting
    existing columns with those names. Each source's last occurrence is truncated to fit the source's quota.
    """
    occurrences = (
        plan.passages.groupBy("doc_id", "epoch")
        .agg(
            *named_exprs(
                shard="min(shard)",
                taken="sum(length)",
                is_whole="sum(length) = max(size)",
            )
        )
        .groupBy("doc_id")
        .agg(*named_exprs(uses="collect_list(struct(epoch, shard, taken, is_whole))"))
    )
    truncated_text = regexp_substr(
        "row.text", format_string(r"^(?:\s*+\S++){%d}+", "taken")
    )
    row = col("row").withField(
        "text", when(col("is_whole"), col("row.text")).otherwise(truncated_text)
    )
    for name in ("epoch", "shard", "taken"):
        row = row.withField(name, col(name))
    selected_docs = (
        pack_rows(docs)
        .join(occurrences, "doc_id")
        .dropDuplicates(["doc_id"])
        .select("row", inline("uses"))
    )
    return selected_docs.select(row.alias("row")).select("row.*")


def _compute_target_sizes(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target size by non-iterative water-filling.

    Sources reach their caps in order of ``cap / weight``. The remaining budget per unit of weight is highest for
    the correct set of capped sources, so it is enough to take the maximum over all prefixes of that order.
    """
    sources = materialize(
        doc_sizes.groupBy("source")
        .agg(*named_exprs(source_size="sum(size)"))
        .join(weights, "source", "left")
        .selectExpr(
            "source",
            "source_size",
            "greatest(weight, 0D) AS weight",
            f"{max_epochs} * source_size AS cap",
        )
    )
    budget = number(
        share * collect_scalar(sources, "double(coalesce(sum(source_size), 0))")
    )
    running_totals = with_running_totals(
        sources.filter("weight > 0"),
        [expr("cap / weight"), "source"],
        ["cap", "weight"],
    )
    budget_per_weight = collect_scalar(
        running_totals,
        f"max(({budget} - running_cap + cap) / (total_weight - running_weight + weight))",
    )
    return sources.selectExpr(
        "source",
        "source_size",
        f"least(cap, weight * {number(budget_per_weight or 0.0)}) AS target",
    )


def _apportion(sources: DataFrame, budget: int, num_blocks: int) -> DataFrame:
    """Return the ``num_blocks`` blocks with the highest quotients, with their one-based rank in ``place``.

    Rounding loses at most half a block per source, which bounds the number of candidates to rank.
    """
    active_sources = sources.filter("target > 0")
    blocks_per_unit = (num_blocks + active_sources.count() / 2) / max(budget, 1)
    candidate_blocks = (
        active_sources.selectExpr(
            "source", "target", f"bigint(target * {number(blocks_per_unit)}) AS last"
        )
        .selectExpr("*", f"explode(sequence(0L, last, {SEATS_PER_RUN**2}L)) AS outer")
        .selectExpr(
            "*",
            f"explode(sequence(outer, least(last, outer + {SEATS_PER_RUN**2 - 1}), {SEATS_PER_RUN}L)) run",
        )
        .repartition("source", "run")
        .selectExpr(
            "source",
            "target",
            f"explode(sequence(run, least(last, run + {SEATS_PER_RUN - 1}))) AS block",
        )
        .selectExpr("source", "block", "target / (2 * block + 1) AS quotient")
    )
    return with_rank(candidate_blocks, [desc("quotient"), "source"], "place").filter(
        col("place") <= num_blocks
    )


def _split_into_blocks(
    doc_sizes: DataFrame, max_epochs: int, block_size: int, seed: int
) -> DataFrame:
    """Split each source's randomly ordered documents into blocks, with one span per document, epoch and block."""
    shuffled_docs = doc_sizes.filter("size > 0").withColumn(
        "lot", xxhash64("doc_id", lit(seed))
    )
    return (
        with_running_totals(
            shuffled_docs, ["lot", "doc_id", "size"], ["size"], by=["source"]
        )
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr(
            "source",
            "doc_id",
            "size",
            "epoch",
            "epoch * total_size + running_size - size AS offset",
        )
        .selectExpr(
            "*",
            f"explode(sequence(offset div {block_size}, (offset + size - 1) div {block_size})) AS block",
        )
        .selectExpr("*", f"greatest(block * {block_size} - offset, 0) AS start")
        .selectExpr(
            "*", f"least((block + 1) * {block_size} - offset, size) - start AS length"
        )
        .drop("offset")
    )
