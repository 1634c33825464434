import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_from_texts,
    make_edge_case_texts,
    generate_text,
    stored,
    words,
    write_documents,
)
from tillroll.llm import queries
from tillroll.llm.quality import (
    FEATURE_BITS,
    dual_coordinate_descent,
    extract_ngram_features,
    score_quality,
    train_quality_model,
)
from tillroll.llm.texts import TextBlock

LABELS_SCHEMA = "doc_id long, label int"


def text_for(doc_id: int) -> str:
    """Return prose for even IDs and synthetic all-caps, low-quality text for odd IDs."""
    return (
        "!! ".join(words(40, doc_id)).upper()
        if doc_id % 2
        else generate_text(40, doc_id)
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    ratios = rng.normal(size=12)
    rows = [np.sort(rng.choice(12, 4, replace=False)) for _ in range(60)]
    features = np.array(
        [
            np.isin(np.arange(12), row) * ratios / np.linalg.norm(ratios[row])
            for row in rows
        ]
    )
    features = np.column_stack([features, np.ones(60)])
    labels = np.where(features @ rng.normal(size=13) + rng.normal(size=60) > 0, 1, -1)
    model = dual_coordinate_descent(
        rows, labels.tolist(), ratios, cost=1.0, epochs=3000, tolerance=1e-7
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - labels * (features @ weights)).sum()
        )

    solution = np.append(model.weights / ratios, model.bias)
    assert all(
        objective(solution) <= objective(solution + delta) + 1e-5
        for delta in rng.normal(0, 0.01, (500, 13))
    )


def test_ratios_use_all_labelled_documents_regardless_of_sample_size(spark):
    texts = list(map(text_for, range(60)))
    labels_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(60)] * 2, LABELS_SCHEMA
    )
    model = train_quality_model(
        create_documents_from_texts(spark, texts), labels_df, sample_rows=0
    )
    counts = np.ones((2, 2**FEATURE_BITS))
    for doc_id, text in enumerate(texts):
        counts[
            1 - doc_id % 2, extract_ngram_features(TextBlock([text.encode()])).values
        ] += 1
    assert np.allclose(
        model.ratios,
        np.log(counts[1] / counts[1].sum() / (counts[0] / counts[0].sum())),
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (1, 0), (1, 1), (2, 7), (99, 1)]]
)
def test_scores_default_to_half_without_valid_labels(spark, labels):
    docs_df = create_documents_from_texts(spark, make_edge_case_texts())
    scores = score_quality(
        docs_df,
        train_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
    ).collect()
    assert [row.score for row in scores] == [0.5] * len(make_edge_case_texts())


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    source_dir = write_documents(
        tmp_path, [(doc_id, text_for(doc_id)) for doc_id in range(100)] + [(100, None)]
    )
    held_out_ids = {
        doc_id for doc_id in range(101) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    results = []
    for flipped_ids in (set(), held_out_ids):
        labels = [(doc_id + 1 + (doc_id in flipped_ids)) % 2 for doc_id in range(100)]
        pq.write_table(
            pa.table({"doc_id": range(100), "quality": labels}),
            tmp_path / "labels.parquet",
        )
        results.append(collect_by_doc_id(queries.quality_classifier(spark, source_dir)))
    assert results[0] == results[1] and 0 < results[0][100].score < 1
    assert {
        doc_id for doc_id, row in results[0].items() if row.held_out
    } == held_out_ids
    assert all(results[0][doc_id].predicted == 1 - doc_id % 2 for doc_id in range(100))


def test_held_out_accuracy_in_both_classes(spark, medium_dir):
    result = collect_by_doc_id(queries.quality_classifier(spark, medium_dir))
    for label in (0, 1):
        class_rows = [
            result[row["doc_id"]]
            for row in stored(medium_dir, "labels")
            if row["quality"] == label
        ]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            > 0.9
        )
