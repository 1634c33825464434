import hashlib

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    replace_random_words,
    create_documents_df,
    lower_ascii,
    create_documents_from_texts,
    make_edge_case_texts,
    generate_text,
)
from tillroll.llm.exact_dedup import Chunker, drop_exact_duplicates, exact_duplicates
from tillroll.llm.texts import TextBlock


def brute_force_exact_duplicates(texts: list) -> dict:
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(lower_ascii(text), []).append(doc_id)
    return {
        doc_id: (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


@pytest.mark.parametrize(
    "chunker",
    [Chunker(), Chunker(mean_bytes=64, fingerprint_bits=2)],
    ids=["usual", "clashing"],
)
def test_duplicate_groups_match_full_text_comparison(spark, chunker):
    first = generate_text(900, seed=1)
    second = generate_text(900, seed=2)
    texts = [
        first,
        first.upper(),
        replace_random_words(first, 1, seed=3),
        first + second,
        second + first,
        first + first,
        first + " ",
    ]
    texts += (
        ["É", "é", "b", "B", "c", "d", "e", "f"]
        + make_edge_case_texts()
        + make_edge_case_texts()[::2]
        + [second] * 40
    )
    result = collect_by_doc_id(
        exact_duplicates(create_documents_from_texts(spark, texts), chunker=chunker)
    )
    assert {
        doc_id: tuple(row) for doc_id, row in result.items()
    } == brute_force_exact_duplicates(texts)


def test_supports_case_sensitive_matching(spark):
    assert (
        exact_duplicates(
            create_documents_from_texts(spark, ["Same", "same"]), ignore_case=False
        )
        .filter("kept")
        .count()
        == 2
    )


def test_chunking_is_lossless_and_stable_after_insertion():
    text = generate_text(20_000, seed=4).encode()
    before, after, periodic = Chunker().chunks(
        TextBlock([text, b"new start " + text, b"x" * 70_000])
    )
    assert b"".join(before) == text and b"".join(periodic) == b"x" * 70_000
    assert len(set(before) - set(after)) <= 2 < len(before)
    assert max(map(len, periodic)) <= 8 * Chunker().mean_bytes


def test_duplicate_rows_count_toward_group_size_and_are_kept_once(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (3, "b"), (4, "c")]
    )
    actual = sorted(
        (row.doc_id, row.group_size, row.kept)
        for row in exact_duplicates(docs).collect()
    )
    assert actual == [
        (1, 2, True),
        (1, 2, True),
        (2, 3, False),
        (3, 3, True),
        (3, 3, True),
        (4, 1, True),
    ]
    assert sorted(row.doc_id for row in drop_exact_duplicates(docs).collect()) == [
        1,
        3,
        4,
    ]
