"""K-means on standardised features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_samp,
    when,
)

from barlake.models.training import vectorize_features, load_record, save_record
from barlake.session import run_concurrently

# K-means only finds a local optimum, so run it with this many seeds and keep the lowest-cost model.
KMEANS_STARTS = 8

# A run has converged when no centre moves further than this, in standardised units.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class Centres:
    """Cluster centres in standardised feature space, along with the scaling parameters.

    A constant feature has a standard deviation of 0 and is standardised to 0.
    """

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    positions: Sequence[Sequence[float]] = ()

    @classmethod
    def fit(
        cls, points: DataFrame, features: Sequence[str], num_clusters: int
    ) -> "Centres":
        """Fit ``num_clusters`` centres, capped at the number of distinct points."""
        count, means, stddevs = points.agg(
            F.count("*"),
            array(*map(avg, features)),
            array(
                *(
                    when(_has_variance(name), stddev_samp(name)).otherwise(0.0)
                    for name in features
                )
            ),
        ).first()
        scaler = cls(list(features), means, stddevs)
        if not count:
            return scaler
        vectors = vectorize_features(
            points.select(array(*scaler.standardised()).alias("features"))
        ).cache()
        fit_tasks = [
            partial(
                KMeans(k=num_clusters, seed=seed, tol=_CONVERGENCE_TOLERANCE).fit,
                vectors,
            )
            for seed in range(KMEANS_STARTS)
        ]
        try:
            best_model = min(
                run_concurrently(points.sparkSession, fit_tasks),
                key=lambda model: model.summary.trainingCost,
            )
        finally:
            vectors.unpersist()
        return replace(
            scaler,
            positions=[centre.tolist() for centre in best_model.clusterCenters()],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Centres":
        return cls(**load_record(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        save_record(spark, asdict(self), path)

    def coordinates(self, feature: str) -> list[float]:
        """Return each centre's standardised value for the given feature."""
        return [centre[self.features.index(feature)] for centre in self.positions]

    def in_order(self, indices: Sequence[int]) -> "Centres":
        """Return a copy with the selected centres, reindexed in the given order."""
        return replace(self, positions=[self.positions[index] for index in indices])

    def standardised(self) -> list[Column]:
        """Return a z-score column for each feature."""
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def nearest(self) -> Column:
        """Return the zero-based index of the centre nearest to each row."""
        point = self.standardised()
        distances = array(
            *(
                sum(
                    (value - coordinate) ** 2
                    for value, coordinate in zip(point, centre)
                )
                for centre in self.positions
            )
        ).cast("array<double>")
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def _has_variance(feature: str) -> Column:
    """Return an aggregate checking that a feature varies beyond rounding error, which scaling would amplify."""
    return F.max(feature) - F.min(feature) > 1e-14
