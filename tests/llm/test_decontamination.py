import random
import re

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    replace_random_words,
    create_documents_from_texts,
    make_edge_case_texts,
    generate_text,
    shingle_set,
    stored,
)
from tillroll.llm import queries
from tillroll.llm.decontamination import (
    INDEX_BYTES,
    contamination_report,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(texts: dict, items: dict, threshold: float = 0.5) -> set:
    def get_shingles(text):
        return shingle_set(
            re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").casefold())
        )

    shingles_by_item = {item_id: get_shingles(text) for item_id, text in items.items()}
    return {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in zip(texts, map(get_shingles, texts.values()))
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    }


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 30_000])
def test_matches_brute_force_for_full_edited_partial_and_split_items(
    spark, index_bytes
):
    rng = random.Random(1)
    items = {
        item_id: generate_text(
            rng.choice([5, 6, 9, 14, 30, 60, 300]), seed=100 + item_id
        )
        for item_id in range(40)
    }
    texts = make_edge_case_texts() + [f"{make_edge_case_texts()[-1]} {items[0]}"]
    for item_id, item in items.items():
        words = item.split()
        filler = generate_text(rng.choice([3, 200, 3000]), seed=item_id)
        half = len(words) // 2
        texts += [
            f"{filler} {item.upper()}, {filler}",
            f"{replace_random_words(item, 1, item_id)}\n{filler}",
            filler,
        ]
        texts += [
            " ".join([filler, *words[: half + 2]]),
            " ".join([*words[:half], filler, *words[half:]]),
        ]
    benchmark = spark.createDataFrame(list(items.items()), BENCHMARK_SCHEMA)
    matches = find_contamination(
        create_documents_from_texts(spark, texts), benchmark, index_bytes=index_bytes
    ).collect()
    assert sorted(map(tuple, matches)) == sorted(
        brute_force_contamination(dict(enumerate(texts)), items)
    )


def test_shared_prompt_alone_is_not_contamination(spark):
    prompt = generate_text(12, seed=1)
    items = [
        (item_id, f"{prompt} {generate_text(30, 10 + item_id)}")
        for item_id in range(1000)
    ]
    docs = create_documents_from_texts(
        spark,
        [f"{prompt} {generate_text(50, 5000 + doc_id)}" for doc_id in range(100)]
        + [items[7][1]],
    )
    assert find_contamination(
        docs, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    ).collect() == [(100, 7, 1.0)]


def test_handles_blank_short_duplicate_and_null_id_items(spark):
    item = generate_text(20, seed=1)
    null_id_item = generate_text(20, seed=2)
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "yes indeed"),
        (5, item),
        (5, item),
        (None, null_id_item),
    ]
    docs = create_documents_from_texts(
        spark,
        [None, "?!", "Yes, indeed!", "yes indeed it is so", f"{item} {null_id_item}"],
    )
    report = collect_by_doc_id(
        contamination_report(docs, spark.createDataFrame(items, BENCHMARK_SCHEMA))
    )
    assert [report[doc_id].n_items for doc_id in range(5)] == [0, 0, 1, 0, 2]


@pytest.mark.parametrize("items", [[], [(1, " ")]])
def test_empty_or_blank_benchmark_flags_nothing(spark, items):
    report = contamination_report(
        create_documents_from_texts(spark, ["some text", ""]),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    assert sorted(report.collect()) == [(0, False, 0, 0.0), (1, False, 0, 0.0)]


def test_query_matches_brute_force(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(small_dir)}
    expected = brute_force_contamination(
        texts, {row["item_id"]: row["text"] for row in stored(small_dir, "benchmark")}
    )
    result = collect_by_doc_id(queries.benchmark_decontamination(spark, small_dir))
    assert result.keys() == texts.keys() and expected
    assert {doc_id for doc_id, row in result.items() if row.contaminated} == {
        doc_id for doc_id, _, _ in expected
    }
