import json
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_from_texts,
    make_edge_case_texts,
    stored,
)
from tillroll.errors import SettingError
from tillroll.llm import queries
from tillroll.llm.token_counts import (
    count_tokens,
    resolve_tokenizer_path,
    find_single_token_pretokens,
)
from tillroll.llm.vocabularies import HuggingFaceVocabulary, load_vocabulary

JSON_MODELS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.TOKENIZER))
    )


def test_counts_match_sentencepiece_on_whitespace_and_special_characters(
    spark, tokenizer
):
    rng = random.Random(1)
    parts = ["  ", " " * 17, "the", "ing", "<s>", "<0x0A>", *"  ▁\n\r\té😀7;\x00"]
    texts = make_edge_case_texts() + [
        "".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    counts = collect_by_doc_id(
        count_tokens(
            create_documents_from_texts(spark, texts),
            resolve_tokenizer_path(queries.TOKENIZER),
        )
    )
    for doc_id, text in enumerate(texts):
        expected = (len((text or "").encode()), len(tokenizer.encode(text or "")))
        assert (counts[doc_id].n_bytes, counts[doc_id].n_tokens) == expected, repr(text)


def test_counts_match_sentencepiece_for_all_vocabulary_pieces(spark, tokenizer):
    pieces = [
        tokenizer.id_to_piece(piece_id)
        for piece_id in range(tokenizer.get_piece_size())
    ]
    texts = [
        " ".join(pieces[start : start + 40]) for start in range(0, len(pieces), 40)
    ]
    texts += [
        "".join(pieces[start : start + 40]) for start in range(0, len(pieces), 40)
    ]
    counts = collect_by_doc_id(
        count_tokens(
            create_documents_from_texts(spark, texts),
            resolve_tokenizer_path(queries.TOKENIZER),
        )
    )
    assert [counts[doc_id].n_tokens for doc_id in range(len(texts))] == [
        len(tokenizer.encode(t)) for t in texts
    ]


def test_only_single_token_pretokens_use_fast_path(tokenizer):
    pretokens = set(
        find_single_token_pretokens(
            load_vocabulary(resolve_tokenizer_path(queries.TOKENIZER))
        )
    )
    assert b" the" in pretokens and b"ing" not in pretokens and b" <s>" not in pretokens
    assert all(
        len(tokenizer.encode(f"x{pretoken.decode()}")) == 2 for pretoken in pretokens
    )


@pytest.mark.parametrize("name", JSON_MODELS)
def test_counts_match_hugging_face_tokenizer_including_special_tokens(spark, name):
    rng = random.Random(2)
    hf_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    whitespace = "   \n\r\t\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
    parts = [
        " the",
        "ING",
        "'s",
        "123",
        "<|endoftext|>",
        "\N{COMBINING ACUTE ACCENT}",
        *whitespace,
        *"éΣ😀—あ;\x00",
    ]
    texts = make_edge_case_texts() + [
        "".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5000)
    ]
    counts = collect_by_doc_id(
        count_tokens(
            create_documents_from_texts(spark, texts), resolve_tokenizer_path(name)
        )
    )
    for doc_id, text in enumerate(texts):
        assert counts[doc_id].n_tokens == len(
            hf_tokenizer.encode(text or "", add_special_tokens=False)
        ), repr(text)


@pytest.mark.parametrize("name", JSON_MODELS)
def test_most_json_vocabulary_words_use_fast_path(name):
    pretokens = find_single_token_pretokens(
        load_vocabulary(resolve_tokenizer_path(name))
    )
    assert b" the" in pretokens and len(pretokens) > 25_000


@pytest.mark.parametrize(
    "change",
    [{"pre_tokenizer": None}, {"normalizer": {"type": "Prepend", "prepend": "_"}}],
)
def test_rejects_tokenizer_with_non_additive_per_word_counts(change):
    tokenizer_config = (
        json.loads(resolve_tokenizer_path(JSON_MODELS[0]).read_bytes()) | change
    )
    with pytest.raises(SettingError, match="split texts at spaces"):
        HuggingFaceVocabulary(json.dumps(tokenizer_config).encode())


def test_query_flags_documents_over_context_limit(spark, small_dir, tokenizer):
    result = collect_by_doc_id(queries.token_counts(spark, small_dir))
    expected = {
        row["doc_id"]: len(tokenizer.encode(row["text"])) for row in stored(small_dir)
    }
    assert {doc_id: row.n_tokens for doc_id, row in result.items()} == expected
    assert {doc_id for doc_id, row in result.items() if row.over_limit} == {
        d for d, n in expected.items() if n > 4096
    }


def test_unset_tokenizer_dir_raises_error_naming_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SettingError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(queries.TOKENIZER)
