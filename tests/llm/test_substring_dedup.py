import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    replace_random_words,
    create_documents_df,
    create_documents_from_texts,
    make_edge_case_texts,
    generate_text,
    stored,
)
from tillroll.llm import queries
from tillroll.llm.substring_dedup import remove_repeats, find_repeated_spans
from tillroll.llm.suffixes import find_repeat_extents, sample_suffixes, sort_strings
from tillroll.llm.texts import TextBlock


def brute_force_duplicate_masks(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return a mask per text marking the bytes in any duplicated window, computed by brute force."""
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                mask[pos : pos + length] = True
    return masks


def runs(mask: np.ndarray) -> list[tuple]:
    return list(
        map(
            tuple,
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist(),
        )
    )


def byte_string_lists(parts: list[bytes], max_parts: int) -> st.SearchStrategy:
    return st.lists(
        st.lists(st.sampled_from(parts), max_size=max_parts).map(b"".join), min_size=1
    )


def assert_matches_brute_force(spark, texts: list, length: int, **options) -> None:
    result = collect_by_doc_id(
        remove_repeats(create_documents_from_texts(spark, texts), length, **options)
    )
    encoded = [(text or "").encode() for text in texts]
    for doc_id, (text, mask) in enumerate(
        zip(encoded, brute_force_duplicate_masks(encoded, length))
    ):
        assert list(map(tuple, result[doc_id].spans)) == runs(mask)
        assert result[doc_id].kept == np.frombuffer(text, np.uint8)[~mask].tobytes()


@settings(deadline=None)
@given(byte_string_lists([b"\0", b"a", b"\xff", b"a" * 8], 6))
def test_multikey_quicksort_returns_byte_order_and_common_prefix_lengths(strings):
    order, lcp_lengths = sort_strings(strings)
    sorted_strings = [strings[i] for i in order]
    assert sorted_strings == sorted(strings)
    for previous, current, lcp in zip(
        sorted_strings, sorted_strings[1:], lcp_lengths[1:]
    ):
        assert previous[:lcp] == current[:lcp] and (
            lcp == len(previous) or previous[lcp] != current[lcp]
        )


@settings(deadline=None, max_examples=300)
@given(
    byte_string_lists([b"a", b"b", b" ", b"ab" * 9, b"a" * 30], 25),
    st.integers(1, 40),
    st.floats(0, 1),
)
def test_sampled_suffixes_find_every_repeated_window(texts, length, key_fraction):
    samples = sample_suffixes(
        TextBlock(texts), length, max(1, round(key_fraction * length))
    )
    locations = list(
        zip(samples["text"], samples["start"], samples["position"], samples["end"])
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    if locations:
        suffixes = [texts[text_index][pos:end] for text_index, _, pos, end in locations]
        left_contexts = [
            texts[text_index][start:pos] for text_index, start, pos, _ in locations
        ]
        for (text_index, _, pos, _), left, right in zip(
            locations, *find_repeat_extents(suffixes, left_contexts, length)
        ):
            masks[text_index][pos - left : pos + right] = True
    assert list(map(runs, masks)) == list(
        map(runs, brute_force_duplicate_masks(texts, length))
    )


def test_periodic_text_does_not_yield_a_suffix_per_byte():
    assert (
        len(
            sample_suffixes(TextBlock([b"x" * 60_000, b"abc" * 20_000]), 400, 100)[
                "key"
            ]
        )
        < 1000
    )


def test_removes_repeats_at_length_threshold_and_in_edge_case_texts(spark):
    passage = generate_text(200, seed=1)
    base = generate_text(400, seed=2, language="de")
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
    ]
    texts += [
        passage[900:1100],
        passage[1100:1300],
        f"({passage[900:1300]})",
        "ä" + base + "ö",
        "Ĥ" + base + "ü",
    ]
    texts += [
        replace_random_words(base, 3, seed=3),
        generate_text(90, seed=4) * 2,
        make_edge_case_texts()[-1][65_300:65_800],
        *make_edge_case_texts(),
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize(("seed", "ranges"), [(1, 1000), (2, 1000), (3, 2)])
def test_frequent_passage_is_matched_across_bucket_boundaries(
    spark, monkeypatch, seed, ranges
):
    monkeypatch.setattr("tillroll.llm.substring_dedup.MAX_RANGES", ranges)
    monkeypatch.setattr("tillroll.llm.substring_dedup.SUFFIXES_PER_SALT", seed)
    rng = random.Random(seed)
    short_text = generate_text(9, seed=5)[:30]
    long_text = generate_text(20, seed=6)[:48]

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 18)))

    texts = [
        generate_noise()
        + rng.choice([short_text, short_text, long_text])
        + generate_noise()
        for _ in range(250)
    ] + [long_text] * 40
    assert_matches_brute_force(spark, texts, 48, bucket_bytes=2500)


def test_boundary_comparisons_find_all_repeats_with_one_suffix_per_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr("tillroll.llm.substring_dedup.SUFFIXES_PER_SALT", 0.01)
    passage = generate_text(9, seed=7)[:36]
    assert_matches_brute_force(
        spark,
        [f"x{passage}y", f"z{passage}", passage[2:], passage[5:]],
        32,
        bucket_bytes=20,
    )


def test_duplicate_row_counts_as_repeated_text(spark):
    text = generate_text(100, seed=8)
    assert find_repeated_spans(
        create_documents_df(spark, [(1, text), (1, text)])
    ).collect() == [(1, [(0, len(text))])]


def test_query_matches_brute_force(spark, tiny_dir):
    result = collect_by_doc_id(queries.suffix_array_dedup(spark, tiny_dir))
    rows = stored(tiny_dir)
    texts = [row["text"].encode() for row in rows]
    for row, text, mask in zip(rows, texts, brute_force_duplicate_masks(texts, 400)):
        digest = hashlib.sha256(
            np.frombuffer(text, np.uint8)[~mask].tobytes()
        ).hexdigest()
        assert result[row["doc_id"]][1:] == (
            len(text),
            mask.sum(),
            len(runs(mask)),
            digest,
        )
