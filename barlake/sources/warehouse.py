"""Warehouse tables: the company dimension, the Bronze, Silver and Gold price layers, and auxiliary tables."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from barlake.schemas import BRONZE, GOLD, SILVER, STOCKS, TableSpec
from barlake.sources.filesystem import Location
from barlake.sources.keyed_table import KeyedTable

STAR_SCHEMA = (STOCKS, BRONZE, SILVER, GOLD)

# A single task sorts each bucket several times, using about 20x the bucket's Parquet size in memory.
_BYTES_PER_BUCKET = 16 * 2**20

# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


def bucket_count(spark: SparkSession, inputs: Iterable[str] = ()) -> int:
    """Return a bucket count that uses every core and fits each bucket in one task once ``inputs`` are loaded."""
    locations = (Location(spark, path) for path in inputs)
    input_bytes = sum(location.size() for location in locations if location.exists())
    return min(
        max(spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_BUCKET),
        _MAX_BUCKETS,
    )


def stored_buckets(spark: SparkSession, root: str) -> int | None:
    """Return the bucket count of the warehouse at ``root``, or None if it does not exist."""
    return KeyedTable(spark, root, BRONZE, buckets=1).stored_buckets()


class Warehouse:
    """A collection of keyed tables under one root directory.

    All price tables share Bronze's bucket count, so rows stay in the same bucket from Bronze to Gold.
    A new warehouse uses ``buckets`` if given, or derives the count from the size of the initial ``inputs``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        inputs: Iterable[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.buckets = (
            stored_buckets(spark, root) or buckets or bucket_count(spark, inputs)
        )
        self._tables: dict[str, KeyedTable] = {}

    def create(self) -> None:
        """Create the dimension table and the three price layers if they do not exist."""
        for spec in STAR_SCHEMA:
            self.table(spec).create()

    def tidy(self) -> None:
        """Compact the tables opened so far as needed. Jobs call this last, after committing their results."""
        for table in self._tables.values():
            table.tidy()

    def table(self, spec: TableSpec) -> KeyedTable:
        if spec.name not in self._tables:
            self._tables[spec.name] = KeyedTable(
                self.spark, self.root, spec, self.buckets
            )
        return self._tables[spec.name]

    @property
    def stocks(self) -> KeyedTable:
        return self.table(STOCKS)

    @property
    def bronze(self) -> KeyedTable:
        return self.table(BRONZE)

    @property
    def silver(self) -> KeyedTable:
        return self.table(SILVER)

    @property
    def gold(self) -> KeyedTable:
        return self.table(GOLD)
