import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barlake.models.bad_prints import score_bars
from barlake.models.clustering import Centres
from barlake.models.direction import build_direction_examples, score_direction
from barlake.models.factor import compute_factor_loadings
from barlake.models.peer_groups import PROFILE_FEATURES, cluster_peer_groups
from barlake.models.regimes import REGIMES, label_regimes
from barlake.models.training import load_record
from barlake.models.volatility import score_volatility, build_volatility_examples
from barlake.plans import models
from barlake.plans.common_sql import STORED_LAYER_CTES, SERIES_WINDOW
from barlake.plans.folder import TableFolder
from barlake.schemas import BRONZE
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import bar, make_closes_df, day, make_df, values


def get_plausible_returns(tables: str) -> pd.DataFrame:
    """Return plausible daily returns pivoted to one row per date and one column per symbol."""
    returns = run_sql(
        tables, f"{STORED_LAYER_CTES} SELECT * FROM plausible"
    ).to_pandas()
    return returns.pivot(
        index="date", columns="stock_symbol", values="daily_return"
    ).sort_index()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_reference_garch(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0
    for daily_return in returns:
        log_likelihood = (
            log_likelihood - (np.log(variance) + daily_return**2 / variance) / 2
        )
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * daily_return**2
            + beta * variance
        )
    return log_likelihood, np.sqrt(252 * variance)


def compute_inertia(points: pd.DataFrame, labels) -> float:
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def find_min_inertia(points: pd.DataFrame, num_clusters: int) -> float:
    rng = np.random.default_rng(0)
    matrix = points.to_numpy()
    inertias = []
    for _ in range(200):
        centroids = rng.choice(matrix, num_clusters, replace=False)
        for _ in range(20):
            labels = ((matrix[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [matrix[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def test_factor_loadings_match_first_singular_vector(spark, tables):
    returns = get_plausible_returns(tables)
    returns = (returns - returns.min()).loc[
        :, (returns.count() >= 200) & (returns.nunique() > 1)
    ]
    z_scores = ((returns - returns.mean()) / returns.std()).fillna(0).to_numpy()
    _, singular_values, components = np.linalg.svd(z_scores, full_matrices=False)
    loadings = components[0] * np.sign(components[0].sum())
    explained_variance_ratio = singular_values[0] ** 2 / (z_scores**2).sum()
    expected = [
        (*entry, explained_variance_ratio)
        for entry in zip(returns.columns, returns.count(), loadings)
    ]
    actual_df = compute_factor_loadings(TableFolder(spark, tables).closes())
    assert_same_rows(actual_df.collect(), expected)


def test_factor_loadings_match_svd_on_long_white_noise_series(spark):
    returns = np.random.default_rng(0).normal(0, 0.01, (2100, 12))
    closes = np.vstack([np.ones(12), 1 + returns]).cumprod(axis=0)
    first_component = np.linalg.svd(
        (returns - returns.mean(0)) / returns.std(0), full_matrices=False
    ).Vh[0]
    actual_df = compute_factor_loadings(
        make_closes_df(spark, {f"S{n:02}": closes[:, n] for n in range(12)})
    )
    assert values(actual_df, "loading") == pytest.approx(
        first_component * np.sign(first_component.sum()), abs=1e-8
    )


def test_garch_fit_is_no_worse_than_grid_search(spark, tables):
    returns = get_plausible_returns(tables)
    fits = models.garch_volatility(spark, tables).collect()
    eligible = returns.count()[(returns.count() >= 200) & (returns.abs().max() > 0)]
    assert_same_rows([fit[:2] for fit in fits], eligible.items())
    alphas, betas = (
        np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    )
    for fit in fits:
        series = returns[fit.stock_symbol].dropna().to_numpy()
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.99
        assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(
            compute_reference_garch(series, fit.alpha, fit.beta)
        )
        assert (
            compute_reference_garch(series, alphas, betas)[0].max()
            <= fit.log_likelihood + 0.01
        )


def test_peer_groups_have_low_inertia_volatility_order_and_saved_centroids(
    spark, tables, tmp_path
):
    result_df = models.risk_profile_clusters(spark, tables, model_dir=str(tmp_path))
    statement = f"""{STORED_LAYER_CTES}
        SELECT stock_symbol, avg(plausible.daily_return) * 252 AS annual_return,
               stddev_samp(plausible.daily_return) * sqrt(252) AS volatility,
               ln(1 + avg(greatest(volume, 0))) AS log_volume
        FROM returns LEFT JOIN plausible USING (stock_symbol, date)
        GROUP BY stock_symbol HAVING count(plausible.daily_return) >= 60"""
    assert_matches_sql(result_df.drop("cluster"), tables, statement)

    profiles = result_df.toArrow().to_pandas()
    cluster_volatility = profiles.groupby("cluster")["volatility"].mean()
    assert (
        cluster_volatility.index.to_list() == [0, 1, 2, 3]
        and cluster_volatility.is_monotonic_increasing
    )
    points = profiles[list(PROFILE_FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std()
    )
    assert compute_inertia(points, profiles["cluster"]) <= 1.1 * find_min_inertia(
        points, 4
    )
    saved_centroids = Centres.load(spark, str(tmp_path / "centres"))
    assert result_df.where(
        saved_centroids.nearest() == result_df["cluster"]
    ).count() == len(profiles)


def test_peer_group_count_does_not_exceed_distinct_profiles(spark, tmp_path):
    closes_df = make_closes_df(
        spark,
        {
            "A": [5] * 70,
            "B": [9] * 70,
            "C": [5, 6] * 35,
            "D": [5] * 70,
            "SHORT": [1, 2],
        },
    )
    assert values(cluster_peer_groups(closes_df, str(tmp_path)), "cluster") == [
        0,
        0,
        1,
        0,
    ]


def test_direction_model_scores_every_holdout_gold_row(spark, tables):
    df = models.next_day_direction(spark, tables)
    statement = f"""{STORED_LAYER_CTES}
        SELECT date, stock_symbol, lead(close_price) OVER ({SERIES_WINDOW}) > close_price AS went_up
        FROM returns WHERE bar_no >= 200 AND date >= DATE '2022-01-01'"""
    assert df.where("p_up BETWEEN 0 AND 1").count() == assert_matches_sql(
        df.drop("p_up"), tables, statement
    )


def test_direction_model_meets_holdout_baseline_without_lookahead_bias(
    spark, data_root, tmp_path
):
    tables = str(data_root / "sf0.01")
    scored_df = models.next_day_direction(spark, tables, model_dir=str(tmp_path))
    returns = run_sql(
        tables,
        f"{STORED_LAYER_CTES} SELECT date, stock_symbol, daily_return FROM returns",
    ).to_pandas()
    holdout = scored_df.dropna().toArrow().to_pandas().merge(returns.fillna(0))
    auc, baseline_auc = (
        compute_roc_auc(holdout[column], holdout["went_up"])
        for column in ("p_up", "daily_return")
    )
    assert auc >= baseline_auc - 0.02
    metrics = load_record(spark, str(tmp_path / "quality"))
    assert metrics == pytest.approx(
        {"model_auc": auc, "baseline_auc": baseline_auc}, abs=1e-3
    )

    date_filter = "date BETWEEN '2022-01-01' AND '2022-06-01'"
    examples_df = build_direction_examples(
        TableFolder(spark, tables).closes().where("date <= '2022-06-01'")
    )
    point_in_time_df = score_direction(
        examples_df.where(date_filter), str(tmp_path / "model")
    )
    assert values(point_in_time_df, "p_up") == pytest.approx(
        values(scored_df.where(date_filter), "p_up")
    )


def test_volatility_model_scores_every_holdout_gold_row(spark, tables):
    df = models.volatility_forecast(spark, tables)
    statement = f"""{STORED_LAYER_CTES}
        SELECT date, stock_symbol, volatility, lead(volatility, 20) OVER ({SERIES_WINDOW}) AS future_volatility
        FROM gold QUALIFY volatility IS NOT NULL AND date >= DATE '2022-01-01'"""
    row_count = assert_matches_sql(df.drop("forecast"), tables, statement)
    assert df.where("forecast BETWEEN 0 AND 10").count() == row_count


def test_volatility_model_beats_naive_baseline_without_lookahead_bias(
    spark, data_root, tmp_path
):
    tables = str(data_root / "sf0.01")
    scored_df = models.volatility_forecast(spark, tables, model_dir=str(tmp_path))
    holdout = (
        scored_df.where("volatility < 1 AND future_volatility < 1")
        .toArrow()
        .to_pandas()
    )
    mae, baseline_mae = (
        holdout[["forecast", "volatility"]]
        .sub(holdout["future_volatility"], axis=0)
        .abs()
        .mean()
    )
    assert mae <= 0.95 * baseline_mae
    metrics = load_record(spark, str(tmp_path / "quality"))
    assert metrics == pytest.approx(
        {"test_rows": len(holdout), "model_error": mae, "baseline_error": baseline_mae}
    )

    date_filter = "date BETWEEN '2022-01-01' AND '2022-06-01'"
    examples_df = build_volatility_examples(
        TableFolder(spark, tables).closes().where("date <= '2022-06-01'")
    )
    point_in_time_df = score_volatility(
        examples_df.where(date_filter), str(tmp_path / "model")
    )
    assert values(point_in_time_df, "forecast") == pytest.approx(
        values(scored_df.where(date_filter), "forecast")
    )


def test_models_return_neutral_predictions_without_training_data(spark, odd_tables):
    cutoff_before_data = dt.date(2000, 1, 1)
    probabilities_df = models.next_day_direction(spark, odd_tables, cutoff_before_data)
    assert set(values(probabilities_df, "p_up")) == {0.5}
    forecasts_df = models.volatility_forecast(
        spark, odd_tables, cutoff_before_data
    ).where("volatility < 1")
    assert values(forecasts_df, "forecast") == pytest.approx(
        values(forecasts_df, "volatility")
    )


def test_score_bars_flags_injected_errors_but_not_level_shifts(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows, injected_keys = [], set()
    for symbol, daily_volatility in enumerate(np.linspace(0.005, 0.03, 20)):
        closes = 100 * np.exp(
            (daily_volatility * rng.standard_t(4, 400) / 2**0.5).cumsum()
        )
        closes[200:] *= rng.choice([0.1, 0.5, 1.6])
        history = [bar(f"S{symbol}", i, close) for i, close in enumerate(closes)]
        for i, field, factor in (
            (50, None, 100),
            (51, None, 100),
            (120, "high_price", 10),
            (300, None, 0.1),
        ):
            bad_price = closes[i] * factor
            history[i] = (
                {**history[i], field: bad_price}
                if field
                else bar(f"S{symbol}", i, bad_price)
            )
            injected_keys.add((f"S{symbol}", day(i)))
        rows += history
    scores_df = score_bars(make_df(spark, BRONZE, rows), str(tmp_path))
    flagged_keys = set(values(scores_df.where("score > 0.5"), "stock_symbol", "date"))
    assert injected_keys <= flagged_keys
    assert len(flagged_keys) <= 1.05 * len(injected_keys)
    assert not any(date == day(200) for _, date in flagged_keys)


def test_all_bars_are_scored_and_invalid_prices_get_max_score(spark, tables):
    scores_df = models.bad_print_scores(spark, tables)
    statement = (
        f"{STORED_LAYER_CTES} SELECT date, stock_symbol, close_price FROM stored"
    )
    in_range_df = scores_df.where("score BETWEEN 0 AND 1").select(
        "date", "stock_symbol", "close_price"
    )
    assert_matches_sql(in_range_df, tables, statement)
    assert set(values(scores_df.where("close_price <= 0"), "score", "reason")) == {
        (1, "non_positive_price")
    }
    assert set(values(scores_df.where("close_price IS NULL"), "score")) == {1}


def test_label_regimes_recovers_synthetic_regimes(spark, tmp_path):
    regime_params = {
        "calm": (0, 0.008),
        "trending": (0.006, 0.01),
        "stressed": (0, 0.04),
    }
    true_labels = np.repeat(
        ["calm", "stressed", "calm", "trending", "stressed", "trending"], 100
    )
    drift, volatility = np.array([regime_params[name] for name in true_labels]).T
    rng = np.random.default_rng(0)
    df = make_closes_df(
        spark,
        {
            f"S{n}": 100 * np.exp(rng.normal(drift, volatility).cumsum())
            for n in range(25)
        },
    )
    labels = np.array(values(label_regimes(df, str(tmp_path)), "regime"))
    after_warmup = np.arange(len(true_labels)) % 100 >= 20
    assert (labels == true_labels)[after_warmup].mean() > 0.98


def test_every_trading_day_gets_one_regime(spark, tables):
    regimes_df = models.market_regimes(spark, tables)
    assert_matches_sql(
        regimes_df.select("date"),
        tables,
        f"{STORED_LAYER_CTES} SELECT DISTINCT date FROM returns",
    )
    assert set(values(regimes_df, "regime")) == set(REGIMES)
