"""Small test corpora with synthetic text generated from syllables."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th ing ou ea wh sh ly ble nd er st re".split(),
    "de": "sch ung keit ä ü ß pf tz ein lich ver ge".split(),
    "ru": "ст но ов ли ра ко ть ый ще жи пр ва".split(),
    "zh": list("的一是不了人我在有他这中"),
}


def words(num_words: int, seed: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "en") -> str:
    return " ".join(words(num_words, seed, language))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


def make_edge_case_texts() -> list[str | None]:
    """Return null, blank, very short, special-character, repetitive and very long texts."""
    return [
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c ",
        "a",
        "12 34 !!",
        "Two  Words",
        "\x00\x00 nul \x00",
        "İstanbul ÉCOLE école straße \N{KELVIN SIGN} \N{NO-BREAK SPACE} \N{LINE SEPARATOR} \x1c \x85",
        "😀 emoji 𝒳 and 漢字 é",
        "ab" * 3000,
        "x" * 70_000,
        generate_text(60_000, seed=999),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def create_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return create_documents_df(spark, list(enumerate(texts)))


def write_documents(output_dir: Path, rows: list[tuple]) -> str:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    pq.write_table(table, output_dir / "documents.parquet")
    return str(output_dir)


def stored(source_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens: list[str], width: int = 5) -> set[tuple]:
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }
