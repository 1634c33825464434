from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    split_words,
    stored,
    write_documents,
)
from tillroll.llm import queries
from tillroll.llm.mixing import (
    apply_mix,
    plan_mix,
    assign_cyclic_weights,
    compute_word_counts,
)


def compute_expected_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets = {name: 1 + index % 3 for index, name in enumerate(names)}, {}
    while weights:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 3 * source_sizes[name]
            for name in weights
            if words_per_weight * weights[name] > 3 * source_sizes[name]
        }
        targets |= capped or {
            name: words_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_mixed_to_target(result: dict, rows: list[dict], tolerance: int) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += len(split_words(row["text"]))
        sampled_sizes[row["source"]] += result[row["doc_id"]].taken
    targets = compute_expected_targets(source_sizes)
    for row in rows:
        actual = result[row["doc_id"]]
        assert (actual.size, actual.source_size) == (
            len(split_words(row["text"])),
            source_sizes[row["source"]],
        )
        assert (
            actual.target == pytest.approx(targets[row["source"]])
            and 0 <= actual.taken <= 3 * actual.size
        )
    assert all(
        abs(sampled_sizes[name] - target) <= tolerance
        for name, target in targets.items()
    )


@pytest.fixture(scope="module")
def uneven():
    sources = ["big"] * 150 + ["Z"] * 30 + ["😀"] * 12 + ["￮"] * 20 + [None] * 9 + [""]
    rows = [
        (doc_id, generate_text(5 + doc_id % 40, doc_id), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (900, None, "en", "blank"), (901, " \n", "en", "big")]


def test_targets_are_capped_and_excess_is_redistributed(spark, tmp_path, uneven):
    source_dir = write_documents(tmp_path, uneven)
    assert_mixed_to_target(
        collect_by_doc_id(queries.source_mix(spark, source_dir)),
        stored(source_dir),
        tolerance=1,
    )


def test_query_meets_targets_within_one_block(spark, small_dir):
    assert_mixed_to_target(
        collect_by_doc_id(queries.source_mix(spark, small_dir)),
        stored(small_dir),
        tolerance=6,
    )


def test_tiny_source_meets_target_under_extreme_skew(spark, tmp_path):
    source_dir = write_documents(
        tmp_path,
        [(1, "word " * 1_000_000, "en", "large"), (2, "two words", "en", "tiny")],
    )
    assert_mixed_to_target(
        collect_by_doc_id(queries.source_mix(spark, source_dir)),
        stored(source_dir),
        tolerance=1,
    )


def test_shard_quotas_match_sainte_lague_apportionment(spark, uneven):
    word_counts = compute_word_counts(create_documents_df(spark, uneven))
    mix = plan_mix(
        word_counts,
        assign_cyclic_weights(word_counts, (1, 2, 3)),
        block_size=16,
        blocks_per_shard=25,
    )
    targets = {
        row.source.name: row.target for row in mix.sources.orderBy("source").collect()
    }
    allocated, expected = Counter(), Counter()
    for block_index in range(round(sum(targets.values()) / 16)):
        next_source = max(
            targets, key=lambda name: targets[name] / (2 * allocated[name] + 1)
        )
        allocated[next_source] += 1
        expected[block_index // 25, next_source] += 1
    assert {
        (row.shard, row.source.name): row.blocks for row in mix.quotas().collect()
    } == expected
    assert (
        max(
            row[2]
            for row in mix.passages.groupBy("source", "block").sum("length").collect()
        )
        == 16
    )


def test_sampling_depends_on_seed_not_partitioning(spark, uneven):
    word_counts = compute_word_counts(create_documents_df(spark, uneven))
    weights = assign_cyclic_weights(word_counts, (1, 2, 3))
    baseline, repartitioned, reseeded = (
        set(
            plan_mix(
                word_counts.repartition(num_partitions), weights, seed=seed
            ).passages.collect()
        )
        for num_partitions, seed in [(1, 1), (5, 1), (1, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_mixed_documents_match_sampled_word_counts(spark, uneven):
    docs = create_documents_df(
        spark, [*uneven, (902, "\t" + generate_text(30_000, 1), "en", "long")] * 2
    )
    word_counts = compute_word_counts(docs)
    mixed_rows = apply_mix(
        docs, plan_mix(word_counts, assign_cyclic_weights(word_counts, (1, 2, 3)))
    ).collect()
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert all(len(split_words(row.text)) == row.taken for row in mixed_rows)
    assert sum(row.taken for row in mixed_rows) == 30_000 + sum(
        len(split_words(row[1])) for row in uneven
    )
