"""Test that the label model recovers labeller accuracies and the scorer agrees with held-out labels."""

import numpy as np
import pyarrow as pa

from effortbook.llm.labellers import fit_label_model
from effortbook.llm.quality_model import fit_quality_model, score_quality
from effortbook.llm.queries import quality_scores
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import read_rows, collect_rows


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.65, 0.55])
    true_labels = np.where(rng.random(40_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.7)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert abs(model.good_share - 0.7) < 0.02
    assert np.allclose([model.right_on_good, model.right_on_bad], accuracies, atol=0.03)
    model_predictions = model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_predictions == (true_labels.ravel() > 0))
        > np.mean(majority_predictions == (true_labels.ravel() > 0)) + 0.03
    )


def test_scorer_agrees_with_sample_labels(spark, sample_data):
    kept_by_id = dict(
        collect_rows(quality_scores(spark, sample_data), "doc_id", "kept")
    )
    labels = read_rows(sample_data, "labels")
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"]]) >= 0.99
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.05
    )


def test_model_generalises_from_bounded_sample_and_scores_edge_cases(spark):
    rows = [
        (n, generate_prose(n) if n % 5 else generate_low_quality_text(n // 5))
        for n in range(500)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    model = fit_quality_model(docs_df, training_documents=150)
    assert (
        model.score(pa.array([generate_prose(n) for n in range(1_000, 1_040)])).min()
        > 0.5
    )
    assert (
        model.score(
            pa.array([generate_low_quality_text(n) for n in range(1_000, 1_040)])
        ).max()
        < 0.5
    )

    scored = collect_rows(
        score_quality(docs_df, model), "doc_id", "quality_score", "kept", "`a.b`"
    )
    assert len(scored) == len(rows)
    assert [row[1:] for row in scored if row[0] in (9_000, 9_001, 9_002)] == [
        (0.0, False, "extra")
    ] * 3
    assert len({row for row in scored if row[0] == 9_050}) == 1


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, [(n, generate_prose(n, 3 + n)) for n in range(200)])
    assert (
        score_quality(docs_df, fit_quality_model(docs_df)).where("NOT kept").isEmpty()
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    model = fit_quality_model(docs_df)
    assert score_quality(docs_df, model).isEmpty()
    assert list(model.score(pa.array(["Some words"]))) == [0.5]
