"""Detect license notices with an exact set-containment join between text blocks and license templates.

Tokens are word bigrams. The first pass counts each template token across the corpus and orders the tokens by
ascending frequency. The second pass splits every text into overlapping blocks and joins them to the templates
using the PPJoin filters (Xiao et al., 2008), none of which produces false negatives:

* prefix: a block must contain one of a template's rarest tokens, so only those are indexed;
* length: a block must contain at least as many template tokens as the template's minimum overlap;
* position: enough tokens must follow the shared token in the block's frequency order.

The templates are shipped to the executors for a map-side join, so no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from tillroll.errors import SettingError
from tillroll.llm.documents import select_valid_documents
from tillroll.llm.license_templates import PHRASES, TEMPLATES, Template
from tillroll.llm.texts import (
    LETTERS_AND_DIGITS,
    RaggedArray,
    TextBlock,
    distinct,
    exact_shingles,
    lower_ascii,
    map_text_partitions,
    map_text_blocks,
    matches,
)

WORDS_PER_TOKEN = 2
PREFILTER_SLOTS = 2**18
FINDINGS_SCHEMA = """
    doc_id long,
    n_words long,
    phrases array<struct<word: long, label: string>>,
    notices array<struct<word: long, label: string, containment: double>>"""


class TemplateTokens:
    """Vocabulary of distinct template tokens. Other tokens cannot contribute to an overlap and are ignored."""

    def __init__(self, templates: Sequence[Template]):
        self.texts = [lower_ascii(template.text.encode()) for template in templates]
        tokens = (
            TextBlock(self.texts).words(LETTERS_AND_DIGITS).shingles(WORDS_PER_TOKEN)
        )
        self.hashes = distinct(tokens.values)
        self.of_template = [
            np.searchsorted(self.hashes, distinct(token_hashes))
            for token_hashes in tokens
        ]
        self.longest = int(tokens.sizes.max(initial=1))
        self.screen = np.zeros(PREFILTER_SLOTS, bool)
        self.screen[self.hashes % PREFILTER_SLOTS] = True

    def find(self, tokens: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and vocabulary ids of the template tokens found in ``tokens``."""
        candidate_positions = np.flatnonzero(
            self.screen[tokens.values.view(np.int64) & PREFILTER_SLOTS - 1]
        )
        probe_idx, token_ids = matches(self.hashes, tokens.values[candidate_positions])
        return candidate_positions[probe_idx], token_ids

    def count(self, blocks: Iterator[TextBlock]) -> Iterator[dict]:
        counts = np.zeros(len(self.hashes), np.int64)
        for texts in blocks:
            _, token_ids = self.find(
                texts.words(LETTERS_AND_DIGITS).shingles(WORDS_PER_TOKEN)
            )
            counts += np.bincount(token_ids, minlength=len(counts))
        yield {"token": np.flatnonzero(counts), "seen": counts[counts > 0]}


class TemplateJoin:
    """Prefix index over the templates, the build side of the join. Blocks start every ``stride`` tokens and span
    twice that many, so any template-length passage is fully contained in one block.
    """

    def __init__(
        self,
        templates: Sequence[Template],
        tokens: TemplateTokens,
        frequency: np.ndarray,
        threshold: float,
    ):
        self.templates = templates
        self.tokens = tokens
        self.stride = tokens.longest
        self.rank = np.argsort(np.argsort(frequency, kind="stable"))
        self.sets = [
            exact_shingles(text, LETTERS_AND_DIGITS, WORDS_PER_TOKEN)
            for text in tokens.texts
        ]
        self.needed = np.array(
            [
                math.ceil(Fraction(str(threshold)) * len(token_set))
                for token_set in self.sets
            ],
            np.int64,
        )
        prefixes = sorted(
            (rank, template_id)
            for template_id, token_ids in enumerate(tokens.of_template)
            for rank in np.sort(self.rank[token_ids])[
                : len(token_ids) - self.needed[template_id] + 1
            ]
        )
        self.prefix_ranks, self.prefix_templates = (
            np.array(prefixes, np.int64).reshape(-1, 2).T
        )

    def candidates(self, tokens: RaggedArray) -> np.ndarray:
        """Return the distinct (text, block, template) index triples that pass all three filters."""
        positions, token_ids = self.tokens.find(tokens)
        text_idx = tokens.owners_of(positions)
        block_idx = (positions - tokens.bounds[text_idx]) // self.stride
        token_block_keys = np.tile(text_idx, 2) << 32 | np.append(
            block_idx, np.maximum(block_idx - 1, 0)
        )
        block_keys, ranks = np.unique(
            [token_block_keys, np.tile(self.rank[token_ids], 2)], axis=1
        )
        block_starts = np.searchsorted(block_keys, block_keys)
        block_ends = np.searchsorted(block_keys, block_keys, "right")

        probe_idx, prefix_idx = matches(self.prefix_ranks, ranks)
        template_ids = self.prefix_templates[prefix_idx]
        length_mask = (block_ends - block_starts)[probe_idx] >= self.needed[
            template_ids
        ]
        probe_idx = probe_idx[length_mask]
        template_ids = template_ids[length_mask]
        position_mask = block_ends[probe_idx] - probe_idx >= self.needed[template_ids]
        return np.unique(
            [
                *np.divmod(block_keys[probe_idx[position_mask]], 2**32),
                template_ids[position_mask],
            ],
            axis=1,
        ).T

    def notices(
        self, texts: TextBlock, words: RaggedArray, starts: np.ndarray, ends: np.ndarray
    ) -> list[list[tuple]]:
        """Return each text's license notices, verifying candidates on the actual words rather than their hashes."""
        verified: dict[tuple, list[tuple[float, str]]] = {}
        for text_idx, block_idx, template_id in self.candidates(
            words.shingles(WORDS_PER_TOKEN)
        ).tolist():
            first_word = words.bounds[text_idx] + block_idx * self.stride
            last_word = (
                min(
                    first_word + 2 * self.stride + WORDS_PER_TOKEN - 1,
                    words.bounds[text_idx + 1],
                )
                - 1
            )
            block_tokens = exact_shingles(
                texts.raw[starts[first_word] : ends[last_word]],
                LETTERS_AND_DIGITS,
                WORDS_PER_TOKEN,
            )
            if (overlap := len(block_tokens & self.sets[template_id])) >= self.needed[
                template_id
            ]:
                label, family, _ = self.templates[template_id]
                verified.setdefault((text_idx, block_idx, family), []).append(
                    (overlap / len(self.sets[template_id]), label)
                )

        notices_by_text = [set() for _ in texts.items]
        for (text_idx, block_idx, family), block_matches in verified.items():
            nearby_matches = [
                match
                for offset in (-1, 0, 1)
                for match in verified.get((text_idx, block_idx + offset, family), ())
            ]
            for containment, label in block_matches:
                if not any(
                    other_containment > containment and other_label != label
                    for other_containment, other_label in nearby_matches
                ):
                    notices_by_text[text_idx].add(
                        (block_idx * self.stride, label, containment)
                    )
        return list(map(sorted, notices_by_text))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` and ``notices`` for every row. Word offsets are zero-based.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. ``phrases`` lists every
    exact phrase match. ``notices`` lists, by starting word offset, each block whose containment of a template's
    tokens reaches ``threshold``, unless another license in the same family matches that passage better.
    A null or empty text has no words and no findings. Duplicate input rows are preserved in the output.
    """
    if not 0 < threshold <= 1:
        raise SettingError("The threshold must lie above 0 and at most at 1.")
    valid_docs = select_valid_documents(docs)
    tokens = TemplateTokens(templates)
    partial_counts = map_text_partitions(
        valid_docs.select("text"),
        tokens.count,
        "token long, seen long",
        normalise=lower_ascii,
    )
    frequency = np.zeros(len(tokens.hashes), np.int64)
    for token_id, count in partial_counts.groupBy("token").sum("seen").collect():
        frequency[token_id] = count
    template_join = TemplateJoin(templates, tokens, frequency, threshold)

    def scan_texts(texts: TextBlock) -> dict:
        starts, ends = texts.word_spans(LETTERS_AND_DIGITS)
        words = texts.hashed(starts, ends)
        return {
            "doc_id": texts.columns["doc_id"],
            "n_words": words.sizes,
            "phrases": _find_phrase_positions(phrases, texts, words, starts, ends),
            "notices": template_join.notices(texts, words, starts, ends),
        }

    return map_text_blocks(
        valid_docs, scan_texts, FINDINGS_SCHEMA, normalise=lower_ascii
    )


def _find_phrase_positions(
    phrases: Mapping[str, str],
    texts: TextBlock,
    words: RaggedArray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list:
    matches_by_text = [[] for _ in texts.items]
    for phrase, label in phrases.items():
        phrase_words = (
            lower_ascii(phrase.encode()).translate(LETTERS_AND_DIGITS).split()
        )
        first_hash, *remaining_hashes = (
            TextBlock(phrase_words).words(LETTERS_AND_DIGITS).values
        )
        positions = np.flatnonzero(words.values == first_hash)
        positions = positions[
            positions + len(phrase_words)
            <= words.bounds[words.owners_of(positions) + 1]
        ]
        for offset, word_hash in enumerate(remaining_hashes, start=1):
            positions = positions[words.values[positions + offset] == word_hash]
        for position, text_idx in zip(positions, words.owners_of(positions)):
            if (
                texts.raw[starts[position] : ends[position + len(remaining_hashes)]]
                .translate(LETTERS_AND_DIGITS)
                .split()
                == phrase_words
            ):
                matches_by_text[text_idx].append(
                    (position - words.bounds[text_idx], label)
                )
    return list(map(sorted, matches_by_text))
