"""Compute exact BPE token counts while minimising calls to the merge loop.

Texts are split into pre-tokens at boundaries that no merge can cross. Pre-tokens known to encode as a single token
are counted by lookup. The rest are deduplicated and merged once per block.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.errors import SettingError
from tillroll.llm.documents import select_valid_documents
from tillroll.llm.texts import TextBlock, map_text_blocks, slice_to_arrow
from tillroll.llm.vocabularies import Vocabulary, load_vocabulary

BLOCK_BYTES = 2**22
MERGE_BATCH = 4096


def count_tokens(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, exactly matching the model's tokenizer library.

    ``model_file`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file and is read only on the driver.
    No BOS or EOS tokens are added, and no truncation or padding is applied. Special tokens such as ``<s>`` are
    treated as plain text by SentencePiece and as single tokens by ``tokenizers``. Null or empty text has zero
    tokens. Duplicate rows are counted separately.
    """
    vocabulary = load_vocabulary(Path(model_file))
    single_token_lookup = pa.array(
        find_single_token_pretokens(vocabulary), pa.large_binary()
    )

    def add_token_counts(block: TextBlock) -> dict:
        return {
            **block.columns,
            "n_tokens": _count_block_tokens(block, vocabulary, single_token_lookup),
        }

    valid_docs = select_valid_documents(docs).selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "text"
    )
    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_text_blocks(
        valid_docs,
        add_token_counts,
        schema,
        normalise=vocabulary.normalise,
        block_bytes=BLOCK_BYTES,
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(tokenizer_dir) / name


def find_single_token_pretokens(vocabulary: Vocabulary) -> list[bytes]:
    """Return the pre-tokens that encode as exactly one token, verified by encoding each vocabulary string separately.

    Vocabulary membership is not sufficient, because the merge order may produce a different tokenization.
    """
    strings = vocabulary.strings()
    return [
        string
        for string, token_count in zip(strings, vocabulary.merge(strings))
        if token_count == 1
    ]


def _count_block_tokens(
    block: TextBlock, vocabulary: Vocabulary, single_token_lookup: pa.Array
) -> np.ndarray:
    starts = block.starts - vocabulary.leading_spaces
    is_boundary = vocabulary.is_cut(np.frombuffer(block.raw, np.uint8))
    is_boundary[starts] = is_boundary[block.ends] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = slice_to_arrow(block.raw, boundaries).dictionary_encode()

    counts = np.ones(len(pre_tokens.dictionary), np.int64)
    merge_indices = np.flatnonzero(
        ~pc.is_in(pre_tokens.dictionary, single_token_lookup).to_numpy(
            zero_copy_only=False
        )
    )
    for offset in range(0, len(merge_indices), MERGE_BATCH):
        batch = merge_indices[offset : offset + MERGE_BATCH]
        counts[batch] = vocabulary.merge(
            pre_tokens.dictionary.take(batch).to_numpy(zero_copy_only=False)
        )

    prefix_sums = np.append(0, np.cumsum(counts[pre_tokens.indices.to_numpy()]))
    totals = (
        prefix_sums[np.searchsorted(boundaries, block.ends)]
        - prefix_sums[np.searchsorted(boundaries, starts)]
    )
    return np.where(block.sizes > 0, totals, 0)
