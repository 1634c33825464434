"""Tests for the pipeline and the contracts shared by all stages and operators."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    create_documents_df,
    make_edge_case_texts,
    generate_text,
    write_documents,
)
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.llm.decontamination import contamination_report
from tillroll.llm.documents import (
    prefiltered_join,
    read_table,
    split_by_id_bitmap,
    exclude_documents,
)
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.language_id import identify_languages, build_language_filters
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.mixing import plan_mix, assign_cyclic_weights, compute_word_counts
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.quality import score_quality, train_quality_model
from tillroll.llm.secret_scan import find_secrets
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.llm.token_counts import count_tokens, resolve_tokenizer_path
from tillroll.storage.scratch import materialize

BENCHMARK_ITEM = generate_text(25, seed=50)
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "kept",
    "score",
    "label",
    "size",
    "start",
    "key",
    "epoch",
    "_word",
    "_bits",
    "_salt",
    "a.b",
    "x y",
]
OPERATORS = {
    "decontamination": lambda docs: contamination_report(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "tokens": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(queries.TOKENIZER)
    ),
    "languages": lambda docs: identify_languages(docs, build_language_filters(docs)),
    "licenses": scan_licenses,
    "exact": exact_duplicates,
    "substrings": remove_repeats,
    "mix": lambda docs: plan_mix(
        word_counts := compute_word_counts(docs),
        assign_cyclic_weights(word_counts, [1]),
        share=3,
    ).passages,
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, docs.selectExpr("doc_id", "1 AS label"))
    ),
    "near": near_duplicates,
    "secrets": find_secrets,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    original = generate_text(200, seed=1)
    texts = {
        1: original,
        2: original.upper(),
        3: replace_random_words(original, 2, seed=2),
        4: f"{generate_text(300, 4)} {BENCHMARK_ITEM}",
    }
    texts |= {
        5: None,
        6: "1234 5678",
        **{doc_id: generate_text(100, doc_id) for doc_id in range(10, 16)},
    }
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}), path / "benchmark.parquet"
    )
    return write_documents(
        path,
        [(doc_id, text, "en", f"source{doc_id % 2}") for doc_id, text in texts.items()],
    )


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in enumerate(make_edge_case_texts())
    ]
    rows += [
        (None, "no id here", "en", "web"),
        (-(2**63), "ab" * 8, None, None),
        *[(2**63 - 1, BENCHMARK_ITEM, None, None)] * 2,
    ]
    rows += [
        (20, BENCHMARK_ITEM * 4, "en", "web"),
        (20, generate_text(90, seed=3) + BENCHMARK_ITEM * 3, "en", "mail"),
    ]
    return materialize(
        create_documents_df(spark, rows).withColumns(
            {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
        )
    )


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs, dropped_ids = read_table(spark, folder), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, folder))
        assert filtered_docs.dtypes == docs.dtypes and set(
            filtered_docs.collect()
        ) <= set(docs.collect())
        dropped_ids.append(
            sorted(row.doc_id for row in docs.subtract(filtered_docs).collect())
        )
        docs = filtered_docs
    assert dropped_ids == [[5, 6], [1], [3], [4]]


def test_pipeline_mixes_filtered_documents_by_source_weight(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    assert dict(mixed.groupBy("source").sum("taken").collect()) == {
        "source0": 267,
        "source1": 533,
    }
    assert {row.doc_id for row in mixed.collect()} <= {2, *range(10, 16)}


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    executed_stages, dropped_id_by_stage = [], {"first": 1, "second": 2, "third": 3}

    def fake_stage(name, spark, docs, sf_dir):
        executed_stages.append(name)
        return docs.filter(col("doc_id") != dropped_id_by_stage[name])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(fake_stage, name)) for name in dropped_id_by_stage],
    )
    corpus_pipeline.run_and_persist(spark, folder, str(tmp_path), resume=True)
    dropped_id_by_stage = {"first": 10}
    with pytest.raises(KeyError, match="second"):
        corpus_pipeline.run_and_persist(spark, folder, str(tmp_path))
    dropped_id_by_stage = {"second": 11, "third": 12}
    corpus_pipeline.main(
        ["--source", folder, "--target", str(tmp_path), "--resume"], spark
    )

    assert executed_stages == [
        "first",
        "second",
        "third",
        "first",
        "second",
        "second",
        "third",
    ]
    name, row_count, path = capsys.readouterr().out.splitlines()[-1].split("\t")
    assert (name, row_count) == ("third", "9")
    assert sorted(row.doc_id for row in spark.read.parquet(path).collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
        13,
        14,
        15,
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_and_empty_inputs(spark, folder, awkward, name, stage):
    result = stage(spark, awkward, folder)
    rows = result.collect()
    assert result.columns[: len(awkward.columns)] == awkward.columns
    assert rows and all(
        row.doc_id is not None and row["a.b"] == row.row == row.kept == "mine"
        for row in rows
    )
    empty_result = stage(spark, materialize(awkward.limit(0)), folder)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_case_and_empty_inputs(awkward, name):
    result = OPERATORS[name](awkward)
    doc_ids = sorted(row.doc_id for row in result.collect())
    if name in ("mix", "secrets"):
        assert doc_ids[0] == -(2**63)
    else:
        assert doc_ids == sorted(
            row.doc_id for row in awkward.filter("doc_id IS NOT NULL").collect()
        )
    empty_result = OPERATORS[name](awkward.limit(0))
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_query_runs_from_command_line(spark, folder, tmp_path):
    main(
        ["exact_dedup", "--source", folder, "--output", str(tmp_path / "groups")], spark
    )
    assert [
        row.doc_id
        for row in spark.read.parquet(str(tmp_path / "groups"))
        .filter("NOT kept")
        .collect()
    ] == [1]


def test_bitmap_false_positives_do_not_affect_results(spark, monkeypatch):
    docs = spark.range(-500, 500).toDF("doc_id")
    selected_ids = spark.range(-500, 500, 90).toDF("doc_id")
    assert split_by_id_bitmap(docs, selected_ids)[0].count() == 12
    monkeypatch.setattr("tillroll.llm.documents.SIEVE_WORDS", 1)
    assert split_by_id_bitmap(docs, selected_ids)[0].count() > 100
    assert (
        prefiltered_join(docs, selected_ids).count(),
        exclude_documents(docs, selected_ids).count(),
    ) == (12, 988)
