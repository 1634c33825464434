import duckdb
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_texts, stored, write_documents
from tillroll.llm import definitions, queries


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.exact_dedup, definitions.EXACT_DUPLICATES_SQL, id="exact"),
        pytest.param(
            queries.minhash_near_dedup,
            definitions.NEAR_DUPLICATE_COMPONENTS_SQL,
            id="near",
        ),
    ],
)
def test_query_matches_reference_sql_on_typical_and_edge_case_texts(
    spark, small_dir, tmp_path, query, statement
):
    texts = [row["text"] for row in stored(small_dir)] + make_edge_case_texts() * 2
    source_dir = write_documents(tmp_path, list(enumerate(texts)))
    result = query(spark, source_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
