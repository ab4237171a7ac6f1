"""Logistic regression on Gold indicators to predict whether a symbol closes higher in its next session."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, zeroifnull

from barlake.functions.windows import lead_value
from barlake.models.training import (
    vectorize_features,
    clip_feature,
    save_record,
    with_neutral_examples,
)
from barlake.operators.indicators import drop_warm_up_rows, with_indicators
from barlake.schemas import SYMBOL
from barlake.sources.scratch import materialize

# Features that are independent of price level, mapped to their clipping limits. Clipping keeps
# bad prints from dominating the fit.
_FEATURE_LIMITS = {
    "daily_return": 0.06,
    "try_divide(daily_return, volatility)": 0.25,
    "double(daily_return = 0)": 1.0,
    "volatility": 1.0,
    "rsi / 100 - 0.5": 0.5,
    "try_divide(macd, close_price)": 0.1,
    "try_divide(close_price, ma50) - 1": 0.3,
    "try_divide(ma50, ma200) - 1": 0.5,
}

_BINS_PER_UNIT = 10_000


def build_direction_examples(closes: DataFrame) -> DataFrame:
    """Build features for every Gold row. ``went_up`` and ``outcome_date`` are null on a symbol's last row."""
    outcomes = closes.withColumns(
        {
            "went_up": lead_value("close_price") > col("close_price"),
            "outcome_date": lead_value("date"),
        }
    )
    features = array(
        *(
            clip_feature(expr(formula), -limit, limit)
            for formula, limit in _FEATURE_LIMITS.items()
        )
    )
    return drop_warm_up_rows(with_indicators(outcomes)).select(
        "date",
        SYMBOL,
        "went_up",
        "outcome_date",
        zeroifnull("daily_return").alias("baseline"),
        features.alias("features"),
    )


def train_direction(examples: DataFrame, model_path: str) -> None:
    """Fit the model on labelled examples and save it."""
    labelled = examples.withColumn("label", col("went_up").cast("double"))
    training = with_neutral_examples(labelled, len(_FEATURE_LIMITS), [0.0, 1.0])
    LogisticRegression(regParam=1e-3, tol=1e-5).fit(training).save(model_path)


def score_direction(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the predicted probability ``p_up`` using a saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        vectorize_features(examples)
    )
    return scored.select(
        *examples.drop("features").columns,
        vector_to_array("probability")[1].alias("p_up"),
    )


def evaluate_direction(scored: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC for the model and for a baseline that ranks by daily return.

    Scores are aggregated into narrow bins to bound the number of rows sorted.
    """
    bins = (
        scored.filter("went_up IS NOT NULL")
        .unpivot("went_up", ["p_up", "baseline"], "ranking", "score")
        .groupBy(
            "ranking",
            floor(clip_feature("score", -1.0, 1.0) * _BINS_PER_UNIT).alias("bin"),
        )
        .agg(
            expr("double(count_if(went_up)) AS rises"),
            expr("double(count_if(NOT went_up)) AS others"),
        )
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("ranking").orderBy("bin"))
        - col("others") / 2
    )
    auc = expr("try_divide(sum(rises * beaten), sum(rises) * sum(others))")
    auc_by_ranking = dict(
        bins.withColumn("beaten", negatives_below).groupBy("ranking").agg(auc).collect()
    )
    return {
        "model_auc": auc_by_ranking.get("p_up"),
        "baseline_auc": auc_by_ranking.get("baseline"),
    }


def predict_direction(
    closes: DataFrame, test_from: dt.date, model_dir: str
) -> DataFrame:
    """Train on outcomes known before ``test_from`` and score rows on or after that date.

    Saves the ``model`` and a ``quality`` report under ``model_dir``.
    """
    examples = materialize(build_direction_examples(closes))
    train_direction(
        examples.filter(col("outcome_date") < test_from), f"{model_dir}/model"
    )
    scored = score_direction(
        examples.filter(col("date") >= test_from), f"{model_dir}/model"
    )
    save_record(closes.sparkSession, evaluate_direction(scored), f"{model_dir}/quality")
    return scored.select("date", SYMBOL, "went_up", "p_up")
