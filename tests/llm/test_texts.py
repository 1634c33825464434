import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_texts,
    shingle_set,
    split_words,
)
from tillroll.llm.texts import NON_WHITESPACE, shingle_sets


def assert_shingle_overlaps_match_reference(texts: list[str], width: int) -> None:
    shingle_ids = shingle_sets([text.encode() for text in texts], NON_WHITESPACE, width)
    word_shingles = [shingle_set(split_words(text), width) for text in texts]
    for i, j in combinations_with_replacement(range(len(texts)), 2):
        assert len(np.intersect1d(shingle_ids[i], shingle_ids[j])) == len(
            word_shingles[i] & word_shingles[j]
        )


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\x00", max_size=24), max_size=5), st.integers(1, 6))
def test_shingle_id_overlaps_match_word_shingle_overlaps(texts, width):
    assert_shingle_overlaps_match_reference(texts, width)


@pytest.mark.parametrize("width", [5, 13])
def test_shingle_ids_stay_exact_when_encoding_would_overflow(width):
    rng = random.Random(1)
    large_vocab_text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(70_000))
    assert_shingle_overlaps_match_reference(
        [
            large_vocab_text,
            replace_random_words(large_vocab_text, 900, seed=2),
            *make_edge_case_texts()[1:],
        ],
        width,
    )
