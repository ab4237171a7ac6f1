import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake.llm.pu_learning import PuSettings, fit_pu_model
from barlake.llm.quality import (
    extract_quality_features,
    score_quality,
    train_quality_model,
    with_quality_score,
)
from barlake.llm.queries import document_quality
from barlake.llm.text_signals import SIGNALS, text_signals
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)


def _make_two_clusters(spark, prior, rows=6000):
    rng = np.random.default_rng(5)
    positive = rng.random(rows) < prior
    features = rng.standard_normal((rows, 3)) + np.outer(positive, [4, -3, 0])
    trusted = positive & (rng.random(rows) < 0.3)
    examples_df = spark.createDataFrame(
        pa.table({"features": features.tolist(), "trusted": trusted})
    ).coalesce(2)
    return examples_df, features, positive, trusted


@pytest.mark.parametrize("prior", [0.25, 0.8])
def test_pu_model_recovers_prior_and_classes_without_negative_labels(spark, prior):
    examples_df, features, positive, _ = _make_two_clusters(spark, prior)
    model = fit_pu_model(examples_df, 3)
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert np.mean((features @ model.weights + model.intercept > 0) == positive) > 0.98


@pytest.mark.parametrize("assumed_prior", [0.4, 0.6])
def test_pu_model_locally_minimizes_non_negative_risk(spark, assumed_prior):
    examples_df, features, _, trusted = _make_two_clusters(spark, 0.5, rows=1000)
    model = fit_pu_model(examples_df, 3, assumed_prior, PuSettings(ridge=3))
    standardized = np.column_stack(
        [np.ones(len(features)), (features - features.mean(0)) / features.std(0)]
    )
    fitted = np.array(
        [
            model.intercept + features.mean(0) @ model.weights,
            *(features.std(0) * model.weights),
        ]
    )

    def risk(weights):
        logits = standardized @ weights
        negative_risk = (
            np.logaddexp(0, logits).mean()
            - assumed_prior * np.logaddexp(0, logits[trusted]).mean()
        )
        positive_risk = assumed_prior * np.logaddexp(0, -logits[trusted]).mean()
        return (
            positive_risk
            + max(negative_risk, 0)
            + 3 / trusted.sum() * weights @ weights / 2
        )

    perturbed = (
        fitted
        + np.random.default_rng(6).standard_normal((2000, 4))
        * np.geomspace(0.01, 1, 2000)[:, None]
    )
    assert risk(fitted) <= min(map(risk, perturbed)) + 2e-3


def test_sample_predictions_are_accurate_without_label_leakage(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pandas()
    rows = {row.doc_id: row for row in document_quality(spark, sample).collect()}
    held_out = np.array(
        [zlib.crc32(str(key).encode()) % 5 == 0 for key in labels.doc_id]
    )
    assert [rows[key].held_out for key in labels.doc_id] == held_out.tolist()
    for quality in (0, 1):
        held_out_ids = labels.doc_id[held_out & (labels.quality == quality)]
        assert np.mean([rows[key].predicted == quality for key in held_out_ids]) >= 0.9

    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet"), tmp_path / "documents.parquet"
    )
    labels.assign(
        quality=labels.quality.where(~held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    rescored = document_quality(spark, str(tmp_path)).collect()
    assert all(
        row.score == pytest.approx(rows[row.doc_id].score, abs=1e-9) for row in rescored
    )


def test_text_signals_for_short_text():
    signals = dict(zip(SIGNALS, text_signals("Go go go!! 42 $\nGo go go!! 42 $")))
    assert (
        signals["upper_case_chars"]
        == signals["symbol_chars"]
        == signals["runs_of_marks"]
        == 2 / (31 + 30)
    )
    assert signals["stuttered_words"] == 2 / (10 + 6) and signals[
        "repeated_word_pairs"
    ] == 4 / (10 + 6)
    assert signals["repeated_lines"] == 1 / (2 + 2)
    assert not any(text_signals(""))


def test_handles_edge_case_rows(spark):
    good = [(n, f"{random_text(n, 40)}.") for n in range(100, 200)]
    # The spam text is synthetic test data.
    spam = [(n, "BUY NOW $$$ " * (n % 9 + 5)) for n in range(200, 240)]
    edge_cases = [
        (1, None),
        (2, ""),
        (None, good[0][1]),
        good[0],
        (3, f"{random_text(3, 3000)} {'BUY NOW $$$ ' * 30_000}"),
    ]
    docs = with_clashing_columns(documents(spark, good + spam + edge_cases))
    trusted_df = spark.createDataFrame(
        [(None,), (100,), *((n,) for n in range(100, 150))], "doc_id long"
    )
    features_df = extract_quality_features(docs)
    model = train_quality_model(features_df, trusted_df)
    result = with_quality_score(docs, model).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(good + spam + edge_cases) and scores == dict(
        score_quality(features_df, model).collect()
    )
    assert 0 <= scores[1] == scores[2] <= 1 and scores[None] == scores[100]
    assert all(scores[key] > 0.5 for key, _ in good) and all(
        scores[key] < 0.3 for key, _ in [*spam, edge_cases[-1]]
    )
    assert_clashing_columns_preserved(result, replaced=["score"])

    no_label_model = train_quality_model(features_df, trusted_df.limit(0))
    assert {
        row.score for row in score_quality(features_df, no_label_model).collect()
    } == {0.5}
    empty_df = extract_quality_features(documents(spark, []))
    assert (
        score_quality(empty_df, train_quality_model(empty_df, trusted_df)).count() == 0
    )
