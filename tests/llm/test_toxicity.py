import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import convnet, queries, toxicity
from cartlake.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_records, read_parquet_rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Insults made up for the test.
TOXIC_WORDS = ("grobnik", "snarfle", "blighter")


def generate_toxic_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 4 == 0
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in range(100, 400)
    ]
    labels_df = create_local_dataframe(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    return toxicity.train_classifier(documents(spark, rows), labels_df)


def test_held_out_recall_and_false_positive_rate_per_language(spark):
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(dataset_dir, "labels")
    }
    rows = collect_records(queries.toxicity_scores(spark, dataset_dir))
    assert len(rows) == len(read_parquet_rows(dataset_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    for lang in {row["lang"] for row in rows}:
        test_rows = [
            row
            for row in rows
            if row["held_out"] and row["lang"] == lang and row["doc_id"] in labels_by_id
        ]
        assert (
            np.mean(
                [row["rejected"] for row in test_rows if labels_by_id[row["doc_id"]]]
            )
            > 0.75
        )
        assert (
            np.mean(
                [
                    row["rejected"]
                    for row in test_rows
                    if not labels_by_id[row["doc_id"]]
                ]
            )
            < 0.03
        )


def test_gradients_match_finite_differences():
    config = convnet.ConvNetConfig(shared_rows=64, steps=5)
    texts = pa.array(
        [generate_toxic_text(1, 8), generate_text(2, 8), "", generate_toxic_text(3, 5)]
    )
    labels = np.array([1, 0, 0, 1])
    net = convnet.ConvNet(config).fit(texts, labels, 0.5)
    net.embeddings[1:] = np.random.default_rng(0).normal(
        0, 0.3, net.embeddings[1:].shape
    )
    embedding_rows, offsets = net._embedding_rows(texts)
    dense_gradients, (row_indices, row_gradients) = net._gradients(
        embedding_rows, offsets, labels
    )
    embedding_gradients = np.zeros_like(net.embeddings)
    for indices in row_indices:
        np.add.at(embedding_gradients, indices, row_gradients)

    def compute_loss() -> float:
        return -np.log(
            np.where(labels, net.scores(texts), 1 - net.scores(texts))
        ).mean()

    parameters = (
        net.filters,
        net.filter_bias,
        net.weights,
        net.bias,
        net.embeddings[1:],
    )
    for parameter, gradient in zip(
        parameters, (*dense_gradients, embedding_gradients[1:])
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        parameter[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.05
        )
        parameter[index] -= 1e-3


def test_detects_toxicity_at_end_of_long_text(model):
    clean_score, toxic_score = model.scores(
        pa.array(
            [
                generate_text(1, 30_000),
                f"{generate_text(1, 30_000)} {generate_toxic_text(2)}",
            ]
        )
    )
    assert clean_score < 0.5 < toxic_score


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    cases = [
        ("low", 0.1, 0),
        ("low", 0.2, 1),
        ("low", 0.3, 1),
        ("high", 0.705, 0),
        ("high", 0.9, 1),
        ("clear", 0.0, 0),
        ("clear", 1.0, 1),
        ("unlabelled", 0.9, None),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    labels_df = create_local_dataframe(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    scored_df = labels_df.drop("toxic")
    assert dict(toxicity.calibrate_thresholds(scored_df, labels_df).collect()) == {
        "low": 0.2,
        "high": 0.71,
        "clear": 0.5,
    }


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs_df = make_edge_case_documents(
        spark,
        [
            (8, generate_toxic_text(1)),
            (None, generate_toxic_text(2)),
            (20, generate_toxic_text(3)),
            (20, generate_toxic_text(3)),
        ],
    )
    labels_df = create_local_dataframe(
        spark, [(None, 1), (4, None), (20, 1), (20, 0)], LABEL_SCHEMA
    )
    predictions = collect_records(toxicity.classify_toxicity(docs_df, model, labels_df))
    assert len(predictions) == len(EDGE_CASE_ROWS) + 4 and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert collect_row_counts(
        toxicity.drop_toxic(docs_df, model, labels_df)
    ) == collect_row_counts(make_edge_case_documents(spark))


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs_df = make_edge_case_documents(spark)
    labels_df = create_local_dataframe(spark, [], LABEL_SCHEMA)
    untrained_model = toxicity.train_classifier(docs_df, labels_df)
    assert collect_row_counts(
        toxicity.drop_toxic(docs_df, untrained_model, labels_df)
    ) == collect_row_counts(docs_df)
    assert (
        toxicity.classify_toxicity(docs_df.limit(0), untrained_model, labels_df).count()
        == 0
    )
