import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
    stored,
    write_documents,
)
from tillroll.llm import queries
from tillroll.llm.language_id import (
    LanguageFilters,
    drop_unidentified,
    identify_languages,
    build_language_filters,
)
from tillroll.llm.texts import TextBlock


@pytest.fixture(scope="module")
def filters(spark):
    languages = ["en"] * 10 + list(SYLLABLES) * 10
    rows = [
        (seed, generate_text(80, seed, language), language)
        for seed, language in enumerate(languages)
    ]
    rows += [
        (900, generate_text(80, 900, "ru"), "de"),
        (901, "qqq", None),
        (902, "", "xx"),
    ]
    return build_language_filters(create_documents_df(spark, rows))


def test_identifies_short_unseen_texts_despite_mislabelled_document(spark, filters):
    expected = list(SYLLABLES) * 25
    texts = [
        generate_text(4, 1000 + seed, language).upper()
        for seed, language in enumerate(expected)
    ]
    result = collect_by_doc_id(
        identify_languages(create_documents_from_texts(spark, texts), filters)
    )
    assert [result[doc_id].lang_pred for doc_id in range(len(expected))] == expected


def test_only_texts_without_letters_are_undetermined(spark, filters):
    result = collect_by_doc_id(
        identify_languages(
            create_documents_from_texts(
                spark, [None, "", "12 + 3", "😀 — €", "qqq", "אבג"]
            ),
            filters,
        )
    )
    assert [result[doc_id].lang_pred for doc_id in range(6)] == ["und"] * 4 + ["en"] * 2
    assert all(row.score == 0 for row in result.values())


def test_drops_unknown_scripts_unless_filters_are_empty(spark, filters):
    docs = create_documents_from_texts(
        spark, [generate_text(30, 77, "de"), "אבג דהו זחט", "42", None]
    )
    assert [row.doc_id for row in drop_unidentified(docs, filters).collect()] == [0]
    assert sorted(
        row.doc_id
        for row in drop_unidentified(docs, build_language_filters(docs)).collect()
    ) == [0, 1]


def test_corrects_for_false_positives_of_saturated_bloom_filter():
    saturated = LanguageFilters(
        ["noise"], (np.random.default_rng(0).random((1, 2**16)) < 0.84).astype(np.uint8)
    )
    text = bytes(
        np.random.default_rng(1).integers(ord("a"), ord("z"), 50_000, np.uint8)
    )
    assert saturated.false_positive_rates[0] > 0.5
    assert saturated.shares(TextBlock([text]))[0, 0] < 0.03


def test_supports_more_languages_than_bits_in_a_byte(spark):
    rows = [
        (doc_id, f"{letter * 6} " * 5, letter)
        for doc_id, letter in enumerate("abcdefghijklmnopqrs")
    ]
    docs = create_documents_df(spark, rows)
    result = collect_by_doc_id(identify_languages(docs, build_language_filters(docs)))
    assert [result[doc_id].lang_pred for doc_id, _, _ in rows] == [
        letter for _, _, letter in rows
    ]


def test_distinguishes_many_languages_within_fixed_memory_budget(spark):
    def generate_language_text(lang_index: int, num_words: int, seed: int) -> str:
        return generate_text(num_words, seed).translate(
            {ord("a") + i: chr(0x4E00 + 26 * lang_index + i) for i in range(26)}
        )

    docs = create_documents_df(
        spark, [(i, generate_language_text(i, 300, i), f"l{i}") for i in range(40)]
    )
    default_filters = build_language_filters(docs)
    small_filters = build_language_filters(docs, filter_bytes=5000)
    assert (
        small_filters.masks.nbytes <= 5000 < default_filters.masks.nbytes
        and small_filters.languages == default_filters.languages
    )
    result = collect_by_doc_id(
        identify_languages(
            create_documents_from_texts(
                spark, [generate_language_text(i, 40, 99) for i in range(40)]
            ),
            small_filters,
        )
    )
    assert [result[i].lang_pred for i in range(40)] == [f"l{i}" for i in range(40)]


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out = {
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    languages = ["ru" if doc_id in held_out else "en" for doc_id in range(40)]
    rows = [
        (doc_id, generate_text(30, doc_id, language), language)
        for doc_id, language in enumerate(languages)
    ]
    result = collect_by_doc_id(
        queries.language_id(spark, write_documents(tmp_path, rows))
    )
    assert {doc_id for doc_id, row in result.items() if row.held_out} == held_out
    assert {row.lang_pred for row in result.values()} == {"en"}


def test_held_out_accuracy(spark, small_dir):
    result = collect_by_doc_id(queries.language_id(spark, small_dir))
    held_out = [row for row in stored(small_dir) if result[row["doc_id"]].held_out]
    assert (
        np.mean([result[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in result.values())
