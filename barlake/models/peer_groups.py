"""Cluster stocks into peer groups by return, risk and trading volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, stddev_samp

from barlake.functions.numbers import TRADING_DAYS_PER_YEAR, annualize_volatility
from barlake.models.clustering import Centres
from barlake.operators.indicators import plausible_return, with_returns
from barlake.schemas import SYMBOL
from barlake.sources.scratch import materialize

PROFILE_FEATURES = ("annual_return", "volatility", "log_volume")


def build_risk_profiles(closes: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for each symbol with enough plausible returns. ``closes`` must include ``volume``."""
    valid_return = plausible_return()
    return (
        with_returns(closes)
        .groupBy(SYMBOL)
        .agg(
            count(valid_return).alias("returns"),
            (avg(valid_return) * TRADING_DAYS_PER_YEAR).alias("annual_return"),
            annualize_volatility(stddev_samp(valid_return)).alias("volatility"),
            expr("log1p(avg(greatest(volume, 0))) AS log_volume"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_peer_groups(
    closes: DataFrame, model_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Return each symbol's risk profile and ``cluster``, numbered from 0 by ascending mean volatility.

    The cluster centres and feature scaling are saved to ``model_dir/centres`` so new stocks can be assigned later.
    """
    profiles = materialize(build_risk_profiles(closes))
    fitted = Centres.fit(profiles, PROFILE_FEATURES, num_clusters)
    cluster_stats = profiles.groupBy(fitted.nearest().alias("cluster")).agg(
        avg("volatility").alias("volatility")
    )
    by_volatility = sorted(
        cluster_stats.collect(), key=lambda row: (row["volatility"], row["cluster"])
    )
    centres = fitted.in_order([row["cluster"] for row in by_volatility])
    centres.save(closes.sparkSession, f"{model_dir}/centres")
    return profiles.withColumn("cluster", centres.nearest())
