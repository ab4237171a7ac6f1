"""Data lake storage: full Parquet snapshots of tables, published atomically.

Each snapshot is written once, to its own directory under ``TABLE/_snapshots``. It is committed by creating an
empty marker file, named after that directory, in ``TABLE/_commits``; the lexicographically last marker identifies
the current snapshot. Nothing is renamed or overwritten, so readers always see a complete snapshot, old or new,
on any file system or object store.
"""

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from barlake.schemas import BRONZE, COMPRESSION, GOLD, SILVER, STOCKS, TableSpec, ddl
from barlake.sources.filesystem import Location, TemporaryFolder

# Lake layout: ROOT/data-lake/FOLDER/TABLE, with one directory per layer and one for other tables.
LAKE_PREFIX = "data-lake"
LAKE_FOLDERS = {
    STOCKS.name: "dimensions",
    BRONZE.name: "bronze_layer",
    SILVER.name: "silver_layer",
    GOLD.name: "gold_layer",
}
DEFAULT_LAKE_FOLDER = "curated_data"

# Number of previous snapshots to retain for in-flight readers and rollback.
DEFAULT_KEEP = 1

# Snapshot directories created by this application, keyed by name. It never deletes any others.
_own_folders: dict[str, TemporaryFolder] = {}


class Contents(NamedTuple):
    """Snapshot metadata: row count (``rows``), content checksum (``digest``) and source label (``origin``)."""

    rows: int
    digest: str
    origin: str

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        origin: str = "",
        write: Callable[[DataFrame], None] | None = None,
    ) -> "Contents":
        """Compute the metadata in a single pass, shared with ``write`` if provided.

        The digest reflects the schema and duplicate rows, but is independent of row order.
        """
        metrics = count("*").alias("count"), F.sum(
            _row_hash(rows).cast("decimal(20, 0)")
        ).alias("total")
        if write:
            observation = Observation()
            write(rows.observe(observation, *metrics))
            row_count, hash_sum = observation.get.values()
        else:
            row_count, hash_sum = rows.agg(*metrics).first()
        return cls(
            row_count,
            short_hash(f"{rows.dtypes} {row_count} {hash_sum}"),
            origin or "unknown",
        )


class Snapshots:
    """Snapshot store for the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Location(spark, path)
        self._folders, self._markers = (
            self._table / "_snapshots",
            self._table / "_commits",
        )

    def exists(self) -> bool:
        """Return whether a readable snapshot exists. An interrupted first publish doesn't count."""
        names = self._table.names()
        return bool(self._committed()) if self._folders.name in names else bool(names)

    def contents(self) -> Contents | None:
        """Return the current snapshot's metadata, or None if nothing has been published."""
        return next(reversed(self._committed().values()), None)

    def files(self) -> str:
        """Return the current snapshot's data directory, falling back to ``path`` for plain Parquet."""
        commits = self._committed()
        return (self._folders / max(commits)).uri if commits else self._table.uri

    def lacks_first_of(self, rows: DataFrame, key: tuple[str, ...]) -> bool:
        """Return whether the snapshot is missing the first row with no nulls in ``key``; False if there is none."""
        key_strings = (col(name).cast("string") for name in key)
        first_row = (
            rows.dropna(subset=key).select(_row_hash(rows), *key_strings).first()
        )
        if not first_row or not self._committed():
            return bool(first_row)
        match_df = (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(self.files())
            .filter(_row_hash(rows) == first_row[0])
        )
        # Key predicates are pushed down to the scan, where Parquet statistics prune nearly all of the snapshot.
        for name in key:
            match_df = match_df.filter(
                col(name) == lit(first_row[name]).cast(rows.schema[name].dataType)
            )
        # Without the sort, take() would launch a series of incremental jobs when no row matches.
        return not match_df.orderBy(*key).take(1)

    def publish(
        self,
        rows: DataFrame,
        contents: Contents | None = None,
        keep: int = DEFAULT_KEEP,
        origin: str = "",
        expect_change: bool = False,
    ) -> bool:
        """Publish ``rows`` as a new snapshot unless the data is unchanged, and return whether it was published.

        If omitted, ``contents`` is computed and labelled with ``origin``. This happens before the write, or during
        it for a first snapshot or when ``expect_change`` is set. Any ``expired_folders`` created by this
        application are then deleted.
        """
        commits = self._committed()

        def is_unchanged() -> bool:
            return (
                bool(commits and contents)
                and commits[max(commits)].digest == contents.digest
            )

        def write(snapshot_df: DataFrame) -> None:
            snapshot_df.write.mode("append").parquet(
                folder.uri, compression=COMPRESSION
            )

        if commits and not contents and not expect_change:
            contents = Contents.of(rows, origin)
        if not is_unchanged():
            folder = TemporaryFolder(
                self._folders, f"{_version(max(commits, default='0')) + 1:010}"
            )
            _own_folders[folder.name] = folder
            if contents:
                write(rows)
            else:
                contents = Contents.of(rows, origin, write)
            if is_unchanged():
                _own_folders.pop(folder.name).remove()
            else:
                self._commit(folder, contents)
        for name in self._expired(keep):
            if name in _own_folders:
                _own_folders.pop(name).remove()
        return not is_unchanged()

    def expired_folders(self, keep: int = DEFAULT_KEEP) -> list[str]:
        """List directories of interrupted publishes and of all but the current and ``keep`` previous snapshots."""
        return [(self._folders / name).uri for name in self._expired(keep)]

    def _expired(self, keep: int) -> list[str]:
        retained = list(self._committed())[-max(keep, 0) - 1 :]
        current_version = _version(max(retained, default="0"))
        return [
            name
            for name in self._folders.names()
            if name not in retained and _version(name) <= current_version
        ]

    def _commit(self, folder: TemporaryFolder, contents: Contents) -> None:
        folder.keep()
        (self._markers / ".".join([folder.name, *map(str, contents)])).make_empty_file()

    def _committed(self) -> dict[str, Contents]:
        markers = (name.split(".") for name in self._markers.names())
        return {
            folder: Contents(int(row_count), digest, origin)
            for folder, row_count, digest, origin in markers
        }


def lake_folder(spec: TableSpec) -> str:
    return LAKE_FOLDERS.get(spec.name, DEFAULT_LAKE_FOLDER)


def lake_path(lake_root: str, spec: TableSpec) -> str:
    return f"{lake_root}/{LAKE_PREFIX}/{lake_folder(spec)}/{spec.name}"


def read_snapshot(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read the current snapshot at ``path`` with its declared schema."""
    return spark.read.schema(ddl(spec.columns)).parquet(Snapshots(spark, path).files())


def read_published(spark: SparkSession, lake_root: str, spec: TableSpec) -> DataFrame:
    """Read the current snapshot of a lake table."""
    return read_snapshot(spark, lake_path(lake_root, spec), spec)


def write_snapshot(rows: DataFrame, path: str, keep: int = DEFAULT_KEEP) -> bool:
    """Publish ``rows`` as the current snapshot at ``path``; see ``Snapshots.publish``."""
    return Snapshots(rows.sparkSession, path).publish(rows, keep=keep)


def short_hash(text: str) -> str:
    """Return a truncated SHA-256 digest that is safe to use in file names."""
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def _row_hash(rows: DataFrame) -> Column:
    columns = [col(f"`{name}`") for name in rows.columns]
    return xxhash64(*columns, *map(isnull, columns))


def _version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
