"""Find near duplicates with MinHash LSH, verify them on full shingle sets and group them into connected components.

Documents that share a bucket in any band are candidates, but the pairs within a bucket are never enumerated:

1. Exact duplicates are collapsed to a single representative.
2. Each candidate is assigned to one size-bounded group (a cell) along with its likely matches. A task holds these
   documents (the cell's residents) in memory, compares them and emits only a spanning forest.
3. Each cell is also probed with a few hub documents: the lowest-id and the shortest document of its residents'
   largest buckets, and the document with the most bucket collisions in their group. This connects a cluster of
   near duplicates of any size at linear cost. Probe-side rows are flagged with ``is_visitor``.
4. Outliers, the documents still outside a bucket's largest component, then probe the bucket's other cells.
   For oversized buckets, a prefix filter prunes the cells that cannot contain a match.

As a result, every candidate pair is compared, pruned or connected transitively.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, row_number, when

from tillroll.errors import SettingError
from tillroll.functions.columns import named_exprs
from tillroll.functions.joins import join_dimension
from tillroll.llm.components import connected_components
from tillroll.llm.documents import (
    prefiltered_join,
    select_valid_documents,
    split_by_id_bitmap,
    exclude_documents,
)
from tillroll.llm.minhash import MinHash
from tillroll.llm.texts import lower_ascii, map_text_partitions, map_text_blocks
from tillroll.storage.scratch import Scratch, materialize

CELL_BYTES = 2**21
# Per-resident overhead added to the text size, which limits a cell of short texts to about a hundred documents.
BYTES_PER_CELL_MEMBER = 2**14
CROWDED_BUCKET = 500
BUCKETS_WITH_HUBS = 4


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Words are split on ASCII whitespace, with A-Z lower-cased. Two documents match if the Jaccard similarity of
    their shingle sets reaches the threshold. A text with fewer than ``shingle_words`` words is a single shingle,
    and a text with no words matches nothing. Each component is identified by its smallest ``doc_id``, and that
    document is kept. Duplicate input rows count as one document but are preserved in the output. ``cell_bytes``
    controls per-task memory and does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise SettingError(
            "The threshold must lie above 0 and at most at 1, and a shingle needs a word."
        )
    minhash = MinHash(threshold, shingle_words)
    valid_docs = select_valid_documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        schema = "doc_id long, n_bytes long, n_shingles long, digest binary, buckets array<long>"
        sketches = scratch.keep(
            map_text_blocks(valid_docs, minhash.sketch, schema, normalise=lower_ascii)
        )
        unique_sketches = scratch.keep(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_bytes", "n_shingles", "buckets")
            .agg(*named_exprs(doc_id="min(doc_id)", copies="count(*)"))
        )
        cell_assignments = scratch.keep(
            _assign_cells(unique_sketches, cell_bytes, scratch)
        )
        components = _find_components(
            split_by_id_bitmap(valid_docs, cell_assignments)[0],
            cell_assignments,
            minhash,
            scratch,
        )
        component_by_digest = (
            unique_sketches.join(components, "doc_id", "left")
            .filter("copies > 1 OR component_id IS NOT NULL")
            .selectExpr("digest", "coalesce(component_id, doc_id) AS smallest")
        )
        return materialize(
            join_dimension(
                sketches,
                scratch.keep(component_by_digest),
                "digest",
                "left",
                ["doc_id"],
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(smallest, doc_id) AS component_id",
                "coalesce(smallest, doc_id) = doc_id AS kept",
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the rows with the smallest ``doc_id`` in each component, preserving all columns."""
    return exclude_documents(docs, near_duplicates(docs, **options).filter("NOT kept"))


def _find_components(
    docs: DataFrame, cell_assignments: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    components = connected_components(
        _links(docs, _build_first_pass_members(cell_assignments), minhash), scratch
    )
    labelled_docs = cell_assignments.join(components, "doc_id", "left").withColumn(
        "label", coalesce("component_id", "doc_id")
    )
    unresolved_buckets = scratch.keep(_find_unresolved_buckets(labelled_docs))
    if unresolved_buckets.isEmpty():
        return components

    members = scratch.keep(
        join_dimension(
            _explode_buckets(labelled_docs),
            unresolved_buckets,
            "bucket",
            spread_by=["doc_id"],
        )
    )
    outliers = members.filter("label != largest")
    if not unresolved_buckets.filter("is_crowded").isEmpty():
        outliers, members = _apply_prefix_filter(members, docs, minhash, scratch)
    visitors = scratch.keep(_find_candidate_cells(outliers, members))
    return connected_components(
        components.union(
            _links(docs, _build_second_pass_members(visitors, labelled_docs), minhash)
        ),
        scratch,
    )


def _explode_buckets(docs: DataFrame) -> DataFrame:
    return docs.withColumn("bucket", explode("buckets")).drop("buckets", "hubs")


def _assign_cells(
    unique_sketches: DataFrame, cell_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each candidate's ``cell``, its shared ``buckets`` and the ``hubs`` of the largest of those buckets.

    Documents are grouped by the smallest ``doc_id`` in their buckets. Large groups are salted across multiple cells.
    """
    grouped_by_bucket = _explode_buckets(unique_sketches).groupBy("bucket")
    bucket_aggs = named_exprs(
        first="min(doc_id)", shortest="min_by(doc_id, n_shingles)", members="count(*)"
    )
    shared_buckets = scratch.keep(
        grouped_by_bucket.agg(*bucket_aggs).filter("members > 1")
    )
    hubs_by_bucket_size = "sort_array(collect_list(struct(members, array(first, shortest) AS hubs)), false)"
    candidates = scratch.keep(
        join_dimension(
            _explode_buckets(unique_sketches),
            shared_buckets,
            "bucket",
            spread_by=["doc_id"],
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            *named_exprs(
                home="min(first)",
                neighbours="sum(members)",
                weight=f"max(n_bytes) + {BYTES_PER_CELL_MEMBER}",
                buckets="collect_list(bucket)",
                hubs=f"flatten(slice({hubs_by_bucket_size}, 1, {BUCKETS_WITH_HUBS}).hubs)",
            )
        )
    )
    group_aggs = named_exprs(
        cells=f"ceil(sum(weight) / {cell_bytes})",
        most_typical="max_by(doc_id, neighbours)",
    )
    large_groups = candidates.groupBy("home").agg(*group_aggs).filter("cells > 1")
    return join_dimension(candidates, large_groups, "home", "left", ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        "buckets",
        *named_exprs(
            cell="xxhash64(home, pmod(xxhash64(doc_id), coalesce(cells, 1)))",
            hubs="array_append(hubs, coalesce(most_typical, home))",
        ),
    )


def _build_first_pass_members(cell_assignments: DataFrame) -> DataFrame:
    """Return the first-pass cell members: all residents, plus the hubs of their buckets as visitors."""
    return (
        cell_assignments.selectExpr(
            "cell", "posexplode(array_prepend(hubs, doc_id)) AS (place, doc_id)"
        )
        .groupBy("doc_id", "cell")
        .agg(*named_exprs(is_visitor="min(place) > 0"))
        .withColumn("label", col("doc_id"))
    )


def _find_unresolved_buckets(labelled_docs: DataFrame) -> DataFrame:
    """Return buckets spanning multiple cells and multiple components, with the ``largest`` component's label."""
    return (
        _explode_buckets(labelled_docs)
        .groupBy("bucket", "label")
        .agg(
            *named_exprs(
                members="count(*)",
                low="min(cell)",
                high="max(cell)",
                fewest="min(n_shingles)",
            )
        )
        .groupBy("bucket")
        .agg(
            *named_exprs(
                largest="max(struct(members, label)).label",
                fewest_shingles="min(fewest)",
                is_crowded=f"sum(members) >= {CROWDED_BUCKET}",
                is_open="count(*) > 1 AND min(low) < max(high)",
            )
        )
        .filter("is_open")
    )


def _apply_prefix_filter(
    members: DataFrame, docs: DataFrame, minhash: MinHash, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the outliers and the members, rekeyed with the outliers' rarest shingles as ``bucket``.

    A match requires an overlap of at least ``needed`` shingles. Of the shingles an outlier shares with other
    components, the ``needed - 1`` most frequent can therefore be dropped without missing a match. Often none remain.
    """
    min_overlap = F.min(
        when(col("label") != col("largest"), _min_overlap(minhash.threshold))
    ).alias("needed")
    member_docs = prefiltered_join(
        docs, members.groupBy("doc_id", "cell", "label").agg(min_overlap)
    )
    schema = "doc_id long, cell long, label long, needed long, shingle long"
    doc_shingles = scratch.keep(
        map_text_blocks(
            member_docs, minhash.shingle_rows, schema, normalise=lower_ascii
        ),
        "zstd",
    )
    component_counts = (
        doc_shingles.select("shingle", "label")
        .distinct()
        .groupBy("shingle")
        .count()
        .filter("count > 1")
    )
    shared_shingles = join_dimension(
        doc_shingles.filter("needed IS NOT NULL"),
        scratch.keep(component_counts),
        "shingle",
        spread_by=["doc_id"],
    )
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    )
    prefixes = scratch.keep(
        shared_shingles.withColumn("place", frequency_rank).filter("place >= needed")
    )
    prefix_matches = join_dimension(
        doc_shingles,
        prefixes.select("shingle").distinct(),
        "shingle",
        "left_semi",
        ["doc_id"],
    )
    return prefixes.withColumnRenamed(
        "shingle", "bucket"
    ), prefix_matches.withColumnRenamed("shingle", "bucket")


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum shingle overlap a member needs to match even the shortest candidate in its bucket."""
    numerator, denominator = threshold.as_integer_ratio()
    doc_bound = f"({numerator} * n_shingles + {denominator - 1}) div {denominator}"
    pair_bound = f"({numerator} * (n_shingles + fewest_shingles) + {numerator + denominator - 1}) div {numerator + denominator}"
    return expr(f"greatest({doc_bound}, {pair_bound})")


def _find_candidate_cells(outliers: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each outlier with the other cells where it shares a bucket with a member of a different component."""
    bucket_cells = members.groupBy("bucket", col("cell").alias("host")).agg(
        *named_exprs(low="min(label)", high="max(label)")
    )
    return (
        join_dimension(outliers, bucket_cells, "bucket", spread_by=["doc_id"])
        .filter("host != cell AND (label != low OR label != high)")
        .selectExpr("doc_id", "host AS cell", "true AS is_visitor", "label")
        .distinct()
    )


def _build_second_pass_members(
    visitors: DataFrame, labelled_docs: DataFrame
) -> DataFrame:
    """Return the second-pass cell members: the visitors, plus the residents of the cells they probe."""
    residents = labelled_docs.join(
        visitors.select("cell").distinct(), "cell", "left_semi"
    )
    return visitors.unionByName(
        residents.selectExpr("doc_id", "cell", "false AS is_visitor", "label")
    )


def _links(docs: DataFrame, cell_members: DataFrame, minhash: MinHash) -> DataFrame:
    docs_by_cell = (
        docs.join(cell_members, "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "is_visitor", "doc_id")
    )
    return map_text_partitions(
        docs_by_cell,
        minhash.link,
        "doc_id long, component_id long",
        normalise=lower_ascii,
    )
