"""BPE vocabularies in two formats, each with the pre-token boundaries at which token counts are additive."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.errors import SettingError
from tillroll.llm.texts import SPACE

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Lookup table of the bytes that can start a Unicode whitespace character in UTF-8.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)


class Vocabulary(ABC):
    """A tokenizer whose token count for a text is the sum of the token counts of its pre-tokens.

    Constructors raise ``SettingError`` if they detect that a model violates this property.
    """

    leading_spaces = 0
    """Number of spaces the model prepends to a text."""

    def normalise(self, text: bytes) -> bytes:
        """Return an equivalent text in which every separator is a plain space."""
        return text

    @abstractmethod
    def strings(self) -> list[bytes]:
        """Return the vocabulary entries as pre-tokens."""

    @abstractmethod
    def is_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a pre-token."""

    @abstractmethod
    def merge(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Encode each pre-token with the underlying tokenizer and return the token counts."""


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model. A pre-token is a run of spaces and the word after it."""

    leading_spaces = 1

    def __init__(self, model_proto: bytes):
        self.tokenizer = SentencePieceProcessor(model_proto=model_proto)
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._pieces()
        ):
            raise SettingError(
                "The model has tokens that span words, so its texts cannot be counted word by word."
            )
        probe = " A  \N{LATIN SMALL LIGATURE FI}\t\n\N{NO-BREAK SPACE}e\N{COMBINING ACUTE ACCENT} "
        if self.tokenizer.normalize(probe) != f" {probe}".replace(
            " ", WORD_BOUNDARY_MARKER
        ):
            raise SettingError(
                "The model must add one leading space to a text and leave it otherwise unchanged."
            )

    def normalise(self, text: bytes) -> bytes:
        return text.replace(WORD_BOUNDARY_MARKER.encode(), b" ")

    def strings(self) -> list[bytes]:
        return [
            self.normalise(piece.encode())
            for piece in self._pieces()
            if piece[0] == WORD_BOUNDARY_MARKER
        ]

    def is_cut(self, data: np.ndarray) -> np.ndarray:
        is_space = data == SPACE
        return is_space & np.append(True, ~is_space[:-1])

    def merge(self, pre_tokens: Sequence[bytes]) -> list[int]:
        # The model prepends the first space itself, except to empty input. A single space is one token.
        return [
            len(ids) or 1
            for ids in self.tokenizer.encode(
                [pre_token[1:] for pre_token in pre_tokens], num_threads=1
            )
        ]

    def _pieces(self) -> list[str]:
        return self.tokenizer.id_to_piece(list(range(self.tokenizer.get_piece_size())))


class HuggingFaceVocabulary(Vocabulary):
    """A Hugging Face tokenizer with a pattern-based pre-tokenizer. A pre-token starts at the last space
    before a word and includes any trailing whitespace up to the next pre-token.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        ):
            raise SettingError(
                "The model has added tokens that take up spaces, so it cannot count word by word."
            )
        probe = [
            "It's",
            " one\n ",
            " of",
            " the ",
            " 1234",
            " 56,",
            " (é)",
            " 漢字\t",
            " x  ",
        ]
        is_additive = (
            sum(self.merge([part.encode() for part in probe]))
            == self.merge(["".join(probe).encode()])[0]
        )
        if (
            not is_additive
            or not self._splits_words()
            or json.loads(tokenizer_json)["model"].get("dropout")
        ):
            raise SettingError(
                "The model must split texts at spaces and always encode a word in the same way."
            )

    def strings(self) -> list[bytes]:
        words = (
            self.tokenizer.decode([token_id]).strip(" ")
            for token_id in range(self.tokenizer.get_vocab_size())
        )
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        return sorted({f" {word.removesuffix(suffix)}".encode() for word in words})

    def is_cut(self, data: np.ndarray) -> np.ndarray:
        return (data == SPACE) & np.append(~IS_WHITESPACE_LEAD_BYTE[data[1:]], False)

    def merge(self, pre_tokens: Sequence[bytes]) -> list[int]:
        texts = (pre_token.decode(errors="replace") for pre_token in pre_tokens)
        return [
            len(self.tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]

    def _splits_words(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("one two")) > 1
        )


def load_vocabulary(path: Path) -> Vocabulary:
    """Load a ``.json`` file as a Hugging Face tokenizer and any other file as a SentencePiece model."""
    return (
        HuggingFaceVocabulary if path.suffix == ".json" else SentencePieceVocabulary
    )(path.read_bytes())
