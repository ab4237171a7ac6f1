"""Shared model utilities for building feature vectors and persisting model metadata."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    explode,
    greatest,
    least,
    lit,
    zeroifnull,
)

from barlake.functions.numbers import nan_to_null

log = logging.getLogger(__name__)


def clip_feature(value: Column | str, low: float, high: float) -> Column:
    """Replace null and NaN with 0, then clip the value to ``[low, high]``."""
    return greatest(least(zeroifnull(nan_to_null(value)), lit(high)), lit(low))


def with_neutral_examples(
    examples: DataFrame, num_features: int, labels: Sequence[float]
) -> DataFrame:
    """Return ``features`` and ``label`` in MLlib format, with one all-zero example appended per given label.

    These act as a weak prior: they have negligible effect alongside real examples, and yield a neutral
    model if there are none.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), num_features).alias("features"),
        explode(lit(list(labels))).alias("label"),
    )
    return vectorize_features(examples.select("features", "label").union(prior))


def vectorize_features(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to an MLlib vector."""
    return df.withColumn("features", array_to_vector("features"))


def save_record(spark: SparkSession, record: Mapping[str, object], path: str) -> None:
    """Log a small record of metrics or parameters and write it as a single JSON line."""
    line = json.dumps(record)
    log.info("%s: %s", path, line)
    spark.range(1, numPartitions=1).select(lit(line)).write.text(path)


def load_record(spark: SparkSession, path: str) -> dict:
    """Read a record written by ``save_record``."""
    return json.loads(spark.read.text(path).first()[0])
