"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and every distinct chunk gets an id. Two texts are equal if and
only if their recipes (ordered lists of chunk ids) are equal. Full texts are never shuffled. A chunk's bytes are
shuffled once, to check for hash collisions, and only if its document has a fingerprint shared with another chunk.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    row_number,
    sort_array,
    struct,
)

from tillroll.functions.joins import join_dimension
from tillroll.llm.documents import select_valid_documents, pack_rows, split_by_id_bitmap
from tillroll.llm.texts import (
    GOLDEN_RATIO,
    TextBlock,
    sliding_uint64_view,
    lower_ascii,
    map_text_blocks,
)
from tillroll.storage.scratch import Scratch, materialize

WINDOW_BYTES = 8


class Chunker:
    """Content-defined chunker that splits after an 8-byte window whose hash is below a threshold.

    Chunks average ``mean_bytes`` and are capped at 8 times that size.
    """

    def __init__(self, mean_bytes: int = 2048, fingerprint_bits: int = 63):
        self.mean_bytes = mean_bytes
        self.fingerprint_bits = fingerprint_bits

    def chunks(self, texts: TextBlock) -> Iterator[list[bytes]]:
        hashes = sliding_uint64_view(texts.raw) * GOLDEN_RATIO
        windows = np.flatnonzero(hashes < np.uint64((2**64 - 1) // self.mean_bytes))
        min_bytes = self.mean_bytes // 8
        max_bytes = self.mean_bytes * 8
        for text, text_offset, text_windows in zip(
            texts.items, texts.starts.tolist(), texts.per_text(windows, windows)
        ):
            boundaries = [0]
            for window in text_windows.tolist():
                if (
                    boundaries[-1] + min_bytes
                    <= (boundary := window + WINDOW_BYTES - text_offset)
                    < len(text)
                ):
                    boundaries.append(boundary)
            spans = pairwise([*boundaries, len(text)])
            yield [
                text[offset : min(offset + max_bytes, end)]
                for start, end in spans
                for offset in range(start, end, max_bytes)
            ]

    def fingerprint(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> 64 - self.fingerprint_bits

    def outline(self, texts: TextBlock) -> dict:
        """Return one row per text, with its SHA-256 digest and ordered chunk fingerprints."""
        return {
            "doc_id": texts.columns["doc_id"],
            "text_sha256": [hashlib.sha256(text).digest() for text in texts.items],
            "fingerprints": [
                list(map(self.fingerprint, chunks)) for chunks in self.chunks(texts)
            ],
        }

    def contents(self, texts: TextBlock) -> dict:
        """Return one row per chunk, with its position, fingerprint and bytes."""
        chunks_per_text = list(self.chunks(texts))
        return {
            "doc_id": np.repeat(
                texts.columns["doc_id"].to_numpy(), list(map(len, chunks_per_text))
            ),
            "position": [
                position
                for chunks in chunks_per_text
                for position in range(len(chunks))
            ],
            "fingerprint": [
                self.fingerprint(chunk)
                for chunks in chunks_per_text
                for chunk in chunks
            ],
            "chunk": [chunk for chunks in chunks_per_text for chunk in chunks],
        }


def exact_duplicates(
    docs: DataFrame, ignore_case: bool = True, chunker: Chunker | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if their bytes are equal, after lowercasing A-Z when ``ignore_case`` is set; a hash match
    alone is never enough. The largest ``doc_id`` in each group is kept. Null and empty texts form one group.
    Duplicate rows count towards ``group_size`` and are preserved in the result. ``text_sha256`` is the digest
    of the normalised text.
    """
    chunker = chunker or Chunker()
    texts = select_valid_documents(docs)
    normalise = lower_ascii if ignore_case else None
    with Scratch(docs.sparkSession) as scratch:
        schema = "doc_id long, text_sha256 binary, fingerprints array<long>"
        doc_fingerprints = scratch.keep(
            map_text_blocks(texts, chunker.outline, schema, normalise=normalise)
        )

        occurrences = doc_fingerprints.select(
            "doc_id", explode("fingerprints").alias("fingerprint")
        )
        shared_fingerprints = scratch.keep(
            occurrences.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .select("fingerprint")
        )
        candidate_df, _ = split_by_id_bitmap(
            texts,
            join_dimension(
                occurrences, shared_fingerprints, "fingerprint", "left_semi"
            ),
        )
        schema = "doc_id long, position int, fingerprint long, chunk binary"
        recipes = _verified(
            doc_fingerprints,
            map_text_blocks(
                candidate_df, chunker.contents, schema, normalise=normalise
            ),
            scratch,
        )

        groups = recipes.groupBy("recipe").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        joined_df = join_dimension(
            recipes,
            scratch.keep(groups.filter("group_size > 1")),
            "recipe",
            "left",
            ["doc_id"],
        )
        return materialize(
            joined_df.selectExpr(
                "doc_id",
                "coalesce(keep_id, doc_id) AS keep_id",
                "coalesce(group_size, 1) AS group_size",
                "coalesce(keep_id, doc_id) = doc_id AS kept",
                "lower(hex(text_sha256)) AS text_sha256",
            )
        )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ``doc_id`` and preserving all columns."""
    duplicates = exact_duplicates(docs, **options).filter("group_size > 1")
    candidate_df, unique_df = split_by_id_bitmap(pack_rows(docs), duplicates)
    deduplicated_df = candidate_df.join(
        duplicates.filter("NOT kept"), "doc_id", "left_anti"
    ).dropDuplicates(["doc_id"])
    return unique_df.unionByName(deduplicated_df).select("row.*")


def _verified(
    doc_fingerprints: DataFrame, chunks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each text's ``recipe``, resolving fingerprint collisions.

    A chunk is identified by its fingerprint, plus a variant number if different chunks share that fingerprint.
    A recipe lists the fingerprints, followed by the variants in position order.
    """
    distinct_chunks = chunks.select("fingerprint", "chunk").distinct()
    collisions = scratch.keep(
        distinct_chunks.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    if collisions.isEmpty():
        return doc_fingerprints.withColumnRenamed("fingerprints", "recipe")

    colliding_chunks = scratch.keep(
        join_dimension(
            chunks, collisions, "fingerprint", "left_semi", ["doc_id", "position"]
        )
    )
    variant = (
        row_number()
        .over(Window.partitionBy("fingerprint").orderBy("chunk"))
        .alias("variant")
    )
    chunk_variants = (
        colliding_chunks.select("fingerprint", "chunk")
        .distinct()
        .select("chunk", variant)
    )
    doc_variants = (
        join_dimension(
            colliding_chunks,
            scratch.keep(chunk_variants),
            "chunk",
            spread_by=["doc_id", "position"],
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set(struct("position", "variant"))).alias("variants"))
    )
    recipe = struct("fingerprints", "variants").alias("recipe")
    return scratch.keep(
        doc_fingerprints.join(doc_variants, "doc_id", "left").select(
            "doc_id", "text_sha256", recipe
        )
    )
