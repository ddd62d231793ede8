"""Tests for the toxicity classifier's held-out accuracy and underlying math. All texts built here are synthetic."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from modelmill.llm import factorization, queries, toxicity
from modelmill.llm.factorization import SparseRows
from modelmill.llm.toxicity import (
    ToxicityTrainingConfig,
    fit_toxicity_model,
    hashed_terms,
    score_toxicity,
)
from modelmill.workspace import create_local_df
from tests.llm.support import (
    collect_multiset,
    collect_by_key,
    make_documents_df,
    generate_text,
)
from tests.support import load

LABELS_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_documents_accurately(spark, large_dir):
    actual = collect_by_key(queries.toxicity_scores(spark, large_dir))
    assert len(actual) == load(large_dir, "documents").num_rows
    for doc_id, row in actual.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        label
        for label in load(large_dir, "labels").to_pylist()
        if actual[label["doc_id"]]["held_out"]
    ]
    for toxic, min_recall in ((0, 0.99), (1, 0.88)):
        correct = [
            actual[label["doc_id"]]["predicted"] == toxic
            for label in held_out
            if label["toxic"] == toxic
        ]
        assert np.mean(correct) >= min_recall


def test_scores_ignore_held_out_labels_extra_columns_and_partitioning(
    spark, tiny_dir, tmp_path
):
    labels_df, documents_df = (
        queries.read_corpus_table(spark, tiny_dir, name)
        for name in ("labels", "documents")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", f"IF({queries.IS_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_key(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_by_key(queries.toxicity_scores(spark, tiny_dir))


def test_learns_term_interactions_that_a_linear_model_cannot(spark):
    # Toxic: an insult aimed at a fictional group, or mockery of an object. Every word is equally frequent in both classes.
    cases = [("vile zorks", 1), ("vile soup", 0), ("cute zorks", 0), ("cute soup", 1)]
    examples = [
        (f"{generate_text(i, 3, 20)} {pair}", toxic)
        for i, (pair, toxic) in enumerate(cases * 700)
    ]
    documents_df = make_documents_df(spark, [text for text, _ in examples])
    labels_df = create_local_df(
        spark,
        [(i, toxic) for i, (_, toxic) in enumerate(examples[:2400])],
        LABELS_SCHEMA,
    )
    test_texts, test_labels = (pa.array(column) for column in zip(*examples[2400:]))

    def compute_accuracy(factors: int) -> float:
        model = fit_toxicity_model(
            documents_df, labels_df, ToxicityTrainingConfig(factors=factors, replicas=2)
        )
        return np.mean((model.scores(test_texts) >= 0.5) == test_labels.to_numpy())

    assert compute_accuracy(8) >= 0.97 and compute_accuracy(0) <= 0.8


def test_max_examples_limits_training_sample_but_not_vocabulary(spark, monkeypatch):
    sample_sizes = []
    original_train = toxicity._trained
    monkeypatch.setattr(
        toxicity,
        "_trained",
        lambda df, *args: sample_sizes.append(df.count()) or original_train(df, *args),
    )
    texts = [generate_text(i, 20) + " vile zorks" * (i % 2) for i in range(2000)]
    documents_df = make_documents_df(spark, texts)
    labels_df = create_local_df(spark, [(i, i % 2) for i in range(2000)], LABELS_SCHEMA)
    full_model, sampled_model = (
        fit_toxicity_model(
            documents_df, labels_df, ToxicityTrainingConfig(max_examples=size, epochs=2)
        )
        for size in (2000, 400)
    )
    assert sample_sizes == [2000, pytest.approx(400, rel=0.15)]
    assert (
        sampled_model.vocabulary.hashes.tolist()
        == full_model.vocabulary.hashes.tolist()
    )
    assert (
        np.mean((sampled_model.scores(pa.array(texts)) >= 0.5) == np.arange(2000) % 2)
        >= 0.99
    )


def test_probabilities_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, (7, 4))
    targets = np.array([1, 0, 1])
    rows = SparseRows(
        np.array([0, 1, 5]), np.array([0, 0, 2, 3, 6, 0, 3]), rng.uniform(0.2, 1.5, 7)
    )

    def predict_proba(weights: np.ndarray) -> np.ndarray:
        logits = []
        for _, indices, values in rows.batches(1):
            pairs = itertools.combinations(zip(indices, values), 2)
            logits.append(
                weights[indices, 0] @ values
                + sum(
                    weights[i, 1:] @ weights[j, 1:] * x * y for (i, x), (j, y) in pairs
                )
            )
        return 1 / (1 + np.exp(-np.array(logits)))

    def compute_loss(weights: np.ndarray) -> float:
        return -np.log(
            np.where(targets, predict_proba(weights), 1 - predict_proba(weights))
        ).sum()

    perturbations = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = np.reshape(
        [
            (compute_loss(parameters + delta) - compute_loss(parameters - delta)) / 2e-6
            for delta in perturbations
        ],
        parameters.shape,
    )
    active_indices, gradient = factorization.compute_gradient(parameters, rows, targets)
    assert factorization.probabilities(parameters, rows) == pytest.approx(
        predict_proba(parameters)
    )
    assert active_indices.tolist() == [0, 2, 3, 6] and gradient == pytest.approx(
        numerical_gradient[active_indices], abs=1e-7
    )


def test_hashed_terms_counts_words_and_stems_per_text():
    texts = ["", "ÉTÉ, «été»…étés!", "—", "Fools fooled foolish,FOOLISH x_1", "fools"]
    actual = hashed_terms(pa.array(texts))
    for text, terms, counts in zip(
        texts, actual["terms"].to_pylist(), actual["counts"].to_pylist()
    ):
        words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
        expected = Counter(
            [*words, *(f"{word[:5]}-" for word in words if len(word) >= 5)]
        )
        assert sorted(counts) == sorted(expected.values())
        assert terms == hashed_terms(pa.array([" ".join(words)]))["terms"][0].as_py()


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    training_rows = [
        (i, generate_text(i, 30) + " vile zorks" * (i % 2), 7) for i in range(10, 90)
    ]
    edge_case_rows = [
        (None, "a", 7),
        (1, None, 7),
        (2, "", 7),
        *[(3, "a", 7)] * 40,
        (4, f"{generate_text(0, 200_000)} vile zorks", 7),
    ]
    documents_df = create_local_df(
        spark, training_rows + edge_case_rows, "doc_id long, text string, score int"
    ).selectExpr("*", "8 AS terms")
    label_rows = [
        (None, 0),
        (1, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 5),
        (9, 0),
        *((i, i % 2) for i in range(10, 90)),
    ]
    labels_df = create_local_df(spark, label_rows, LABELS_SCHEMA)
    scored_rows = score_toxicity(
        documents_df, fit_toxicity_model(documents_df, labels_df)
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(training_rows + edge_case_rows) and all(
        0 <= row.score <= 1 and row.terms == 8 for row in scored_rows
    )
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[4]
    untrained_model = fit_toxicity_model(
        documents_df.limit(0), labels_df.limit(0), ToxicityTrainingConfig(epochs=1)
    )
    assert collect_multiset(score_toxicity(documents_df, untrained_model), "score") == {
        (0.5,): len(scored_rows)
    }
    assert score_toxicity(documents_df.limit(0), untrained_model).count() == 0
