import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    replace_random_words,
    lower_ascii,
    create_documents_from_texts,
    make_edge_case_texts,
    generate_text,
    shingle_set,
    split_words,
    stored,
)
from tillroll.llm import near_dedup, queries
from tillroll.llm.components import connected_components
from tillroll.llm.minhash import MinHash
from tillroll.llm.near_dedup import CELL_BYTES, near_duplicates
from tillroll.storage.scratch import Scratch


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts: dict, threshold_percent: int) -> dict:
    shingles_by_doc = {
        doc_id: shingle_set(split_words(lower_ascii(text)))
        for doc_id, text in texts.items()
    }
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingles_by_doc.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingles_by_doc[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    roots = brute_force_components(shingles_by_doc, edges)
    return {
        doc_id: (doc_id, len(shingles_by_doc[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


@pytest.mark.parametrize("cell_bytes", [CELL_BYTES, 100_000])
def test_components_match_brute_force_near_threshold(spark, monkeypatch, cell_bytes):
    monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", 20)
    base_text = generate_text(120, seed=1)
    chain = [generate_text(100, seed=2)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 1, seed=step))
    texts = (
        [replace_random_words(base_text, 1 + seed % 4, seed) for seed in range(200)]
        + chain
        + [chain[3].upper()] * 30
    )
    texts += make_edge_case_texts() * 2 + [
        "two\nwords",
        "one two three four",
        "one two three four five",
        "a a a a a a",
        "a " * 9,
    ]
    random.Random(3).shuffle(texts)
    result = collect_by_doc_id(
        near_duplicates(
            create_documents_from_texts(spark, texts),
            threshold=0.8,
            cell_bytes=cell_bytes,
        )
    )
    assert {
        doc_id: tuple(row) for doc_id, row in result.items()
    } == brute_force_near_duplicates(dict(enumerate(texts)), 80)


def test_avoids_all_pairs_comparison_for_documents_sharing_a_template(
    spark, monkeypatch
):
    template = generate_text(100, seed=1)
    candidate_counts = []
    texts = [
        " ".join([template, *(f"own{seed}x{i}" for i in range(9 + seed % 20))])
        for seed in range(3000)
    ]

    def spy_on_links(rows, candidates, scheme, original_links=near_dedup._links):
        candidate_counts.append(candidates.count())
        return original_links(rows, candidates, scheme)

    monkeypatch.setattr(near_dedup, "_links", spy_on_links)
    monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", 50)
    result = collect_by_doc_id(
        near_duplicates(create_documents_from_texts(spark, texts), threshold=0.8)
    )
    # All texts share 96 shingles, so two are near duplicates if their unique suffixes total at most 24 words.
    assert {doc_id for doc_id, row in result.items() if not row.kept} == {
        n for n in range(1, 3000) if n % 20 <= 6
    }
    assert sum(candidate_counts) < 3 * len(texts)


def test_pair_matches_at_threshold_but_not_below(spark):
    def make_prefix(num_shingles: int, seed: int) -> str:
        return " ".join(f"w{seed}x{i}" for i in range(num_shingles + 4))

    texts = [
        make_prefix(size, seed) for seed in range(100) for size in (100, 85 - seed % 2)
    ]
    result = collect_by_doc_id(
        near_duplicates(create_documents_from_texts(spark, texts), threshold=0.85)
    )
    assert sorted(doc_id for doc_id, row in result.items() if not row.kept) == list(
        range(1, 200, 4)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95, 1.0])
def test_lsh_bands_limit_false_negatives_to_one_in_a_million(threshold):
    minhash = MinHash(threshold, shingle_words=5)
    assert (1 - threshold**minhash.width) ** minhash.bands <= 1e-6
    assert (
        minhash.width * minhash.bands <= 256
        and minhash.min_agreement <= 256 * threshold
    )


def test_finds_connected_components_of_paths_stars_and_cycles(spark):
    path = random.Random(4).sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (70, 71),
        (71, 72),
        (72, 70),
        (71, 70),
    ]
    with Scratch(spark) as scratch:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), scratch
            ).collect()
        )
    roots = brute_force_components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_query_matches_brute_force(spark, small_dir):
    result = {
        doc_id: tuple(row)
        for doc_id, row in collect_by_doc_id(
            queries.minhash_near_dedup(spark, small_dir)
        ).items()
    }
    assert result == brute_force_near_duplicates(
        {row["doc_id"]: row["text"] for row in stored(small_dir)}, 85
    )
