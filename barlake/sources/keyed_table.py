"""Merge-on-read upserts on a plain Spark Parquet table.

Parquet has no ``MERGE``, and rewriting a table to change one day is too expensive. A keyed table is therefore
a regular external table partitioned by ``batch`` and ``year``. Each write appends a batch containing only its
own rows, and reads deduplicate to the latest version of each key. Price tables are bucketed by symbol, so
deduplication and downstream per-symbol windows need only a local sort, with no shuffle.

A batch becomes visible only once its empty commit marker file exists. Data files are never modified
or deleted, so a job can safely stop at any point and a DataFrame keeps the snapshot it was read from.
A table supports only one writer at a time.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from barlake.operators.keys import diff_rows, latest_in_series, latest_per_key
from barlake.schemas import COMPRESSION, SYMBOL, TableSpec, ddl
from barlake.sources.filesystem import Location
from barlake.sources.scopes import Scope

# ``tidy`` compacts any year that spans more batches than this, which bounds read amplification.
MAX_LIVE_BATCHES = 32

# Marker types. A marker's name is its number, type and the batch's first year, such as ``12.changes.2023``.
_BUCKETS = "buckets"
_STARTED = "started"
_CHANGES = "changes"
_OFFERS = "offers"
_FULL = "full"

_AFTER_ALL_YEARS = 10**7


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs write to a table concurrently. The earlier job's rows may have been superseded."""


class _Batch(NamedTuple):
    """Metadata for one write. Its rows from ``end_year`` onward are superseded by a later full batch."""

    number: int
    kind: str
    first_year: int = 0
    end_year: int = _AFTER_ALL_YEARS


class KeyedTable:
    """A table with one row per key, stored in the ``spec.name`` directory under ``root``.

    ``buckets`` applies only at creation; an existing table keeps its bucket count.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, buckets: int):
        self.spark = spark
        self.spec = spec
        self.location = Location(spark, root) / spec.name
        self._marker_folder = self.location / "_markers"
        self._stored_columns = {
            **spec.columns,
            **spec.precedence,
            "removed": "boolean",
            "written": "int",
        }
        self._buckets = buckets
        self._catalog_name: str | None = None
        self._catalogued_batches: set[int] = set()

    def create(self) -> str:
        """Create the table if it doesn't exist, preserving any stored data, and return its catalog name."""
        if self._catalog_name:
            return self._catalog_name
        if existing_buckets := self.stored_buckets():
            self._buckets = existing_buckets
        else:
            self._mark(_Batch(self._buckets, _BUCKETS))
        uri = self.location.qualified()
        name = f"{self.spec.name}_{hashlib.sha256(f'{uri} {self._buckets}'.encode()).hexdigest()[:16]}"
        bucket_clause = f"CLUSTERED BY ({SYMBOL}) SORTED BY ({', '.join(self.spec.key)}) INTO {self._buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl(self._stored_columns)}, batch int, year int) USING parquet "
            f"OPTIONS (compression '{COMPRESSION}') "
            f"PARTITIONED BY (batch, year) {bucket_clause if self.spec.bucketed else ''} LOCATION :uri",
            args={"uri": uri},
        )
        self._catalog_name = name
        return name

    def stored_buckets(self) -> int | None:
        """Return the bucket count the table was created with, or None if it doesn't exist yet."""
        return min((marker.number for marker in self._markers(_BUCKETS)), default=None)

    def read(
        self, scope: Scope | None = None, with_precedence: bool = False
    ) -> DataFrame:
        """Read the current snapshot of the table. Later writes don't affect the result.

        ``scope`` filters rows before deduplication, which makes reading a small subset cheap.
        """
        df = self._current(self._live_batches(), scope)
        return df.select(
            *self.spec.columns, *(self.spec.precedence if with_precedence else ())
        )

    def written_keys(self) -> DataFrame:
        """Return the key of every stored row version, for queries that don't need deduplication."""
        return self.versions().select(*self.spec.key)

    def versions(self, after: int = 0) -> DataFrame:
        """Scan the row versions ``written`` after the given batch, including tombstones, without deduplicating."""
        later_batches = [
            batch for batch in self._live_batches() if batch.number > after
        ]
        df = self._scan(later_batches).select(*self.spec.columns, "written")
        return df.filter(col("written") > after) if after else df

    def last_written(self) -> DataFrame:
        """Scan the last batch's latest year. Empty after a conditional upsert, whose rows may not have applied."""
        batches = [
            batch for batch in self._live_batches()[-1:] if batch.kind != _OFFERS
        ]
        years = [
            year
            for batch in batches
            for year in _partition_values(self.location / f"batch={batch.number}")
        ]
        return (
            self._scan(batches)
            .filter(f"year = {max(years, default=0)} AND NOT removed")
            .select(*self.spec.columns)
        )

    def last_batch(self) -> int:
        """Return the last committed batch number, or 0 if there is none."""
        return max((batch.number for batch in self._live_batches()), default=0)

    def state(self) -> str:
        """Return a version token that changes on every write, even if the table is rebuilt at the same location."""
        commit_times = [
            self._marker(batch).modified() for batch in self._live_batches()[-1:]
        ]
        return f"{self.location.qualified()} {self.last_batch()} {commit_times}"

    def is_new(self) -> bool:
        """Return whether the table has no committed batches yet."""
        return not self.last_batch()

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert new rows and fully replace existing ones by key, without reading the table.

        ``rows`` must have unique keys. Empty input leaves the table unchanged. Like all writes, this
        returns the rows read back from storage, which is cheaper than recomputing them.
        """
        return self._append(rows, self._claim(_CHANGES))

    def offer(self, rows: DataFrame) -> DataFrame:
        """Upsert conditionally, keeping any existing row that ranks higher on the ``precedence`` columns."""
        return self._append(rows, self._claim(_OFFERS))

    def upsert_changed(self, rows: DataFrame, scope: Scope | None = None) -> DataFrame:
        """Upsert and return only the new or changed rows.

        Pass a ``scope`` that covers all input rows to read only that part of the table.
        """
        return self.upsert(
            rows if self.is_new() else diff_rows(rows, self.read(scope), self.spec.key)
        )

    def sync(self, rows: DataFrame, scope: Scope) -> DataFrame:
        """Apply the inserts, updates and deletes needed to match ``rows`` within ``scope``.

        In-scope rows missing from the input are tombstoned; rows outside the scope are unchanged.
        """
        if self.is_new():
            return self.upsert(rows)
        changes_df = diff_rows(
            rows.select(*self.spec.columns),
            self.read(scope),
            self.spec.key,
            deletes=True,
        )
        return self._append(
            changes_df, self._claim(_CHANGES), removed="change = 'delete'"
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the entire table contents with ``rows``."""
        return self._append(rows, self._claim(_FULL))

    def clear(self) -> None:
        """Truncate the table by committing an empty full batch."""
        self._commit(self._claim(_FULL))

    def compact(self, from_year: int = 0) -> None:
        """Compact ``from_year`` and all later years into one batch. Files for earlier years are not rewritten."""
        # Reserve the batch number before reading, so compaction can't supersede a batch it didn't read.
        batch = self._claim(_FULL)._replace(first_year=from_year)
        self._append(
            self._current(self._live_batches(), from_year=from_year),
            batch,
            written="written",
        )

    def tidy(self) -> None:
        """Compact from the earliest year that spans more than ``MAX_LIVE_BATCHES`` batches, if any."""
        live_batches = self._live_batches()
        for year in sorted({batch.first_year for batch in live_batches}):
            if (
                sum(batch.first_year <= year < batch.end_year for batch in live_batches)
                > MAX_LIVE_BATCHES
            ):
                return self.compact(year)

    def obsolete_folders(self) -> list[str]:
        """List superseded or orphaned partition directories that a retention policy may delete."""
        end_years = {batch.number: batch.end_year for batch in self._live_batches()}
        folders = []
        for number in _partition_values(self.location):
            folder = self.location / f"batch={number}"
            if number in end_years:
                folders += [
                    f"{folder.uri}/year={y}"
                    for y in _partition_values(folder)
                    if y >= end_years[number]
                ]
            elif number < max(end_years, default=0):
                folders.append(folder.uri)
        return folders

    def _current(
        self, live_batches: list[_Batch], scope: Scope | None = None, from_year: int = 0
    ) -> DataFrame:
        df = self._scan(live_batches).filter(col("year") >= from_year)
        if scope is not None:
            df = scope.select(df, self._buckets if self.spec.bucketed else None)
        return (
            self._newest_versions(df, live_batches).filter("NOT removed")
            if len(live_batches) > 1
            else df
        )

    def _newest_versions(
        self, rows: DataFrame, live_batches: list[_Batch]
    ) -> DataFrame:
        """Deduplicate by key, choosing by precedence among the last upsert and any later conditional upserts."""
        order_by = ["batch"]
        upsert_batches = [
            batch.number for batch in live_batches if batch.kind == _CHANGES
        ]
        if any(batch.kind == _OFFERS for batch in live_batches):
            order_by = [*self.spec.precedence, "batch"]
            if max(upsert_batches, default=0) > live_batches[0].number:
                upsert_batch = when(
                    col("batch").isin(upsert_batches), col("batch")
                ).otherwise(0)
                last_upsert = F.max(upsert_batch).over(
                    Window.partitionBy(*self.spec.key)
                )
                rows = rows.withColumn("last_upsert", last_upsert).filter(
                    "batch >= last_upsert"
                )
        if self.spec.bucketed:
            return latest_in_series(rows, order_by, step=self.spec.key[1])
        return latest_per_key(rows, self.spec.key, order_by)

    def _append(
        self,
        rows: DataFrame,
        batch: _Batch,
        removed: str = "false",
        written: str | None = None,
    ) -> DataFrame:
        name = self.create()
        values = {
            column: "NULL"
            for column in self.spec.precedence
            if column not in rows.columns
        }
        values |= {"removed": removed, "written": written or batch.number}
        casts = [
            f"CAST({values.get(c, f'`{c}`')} AS {dtype}) AS `{c}`"
            for c, dtype in self._stored_columns.items()
        ]
        year_expr = "greatest(year(date), 0)" if "date" in self.spec.key else 0
        rows = rows.selectExpr(*casts).selectExpr(
            "*", f"{batch.number} AS batch", f"{year_expr} AS year"
        )
        (
            rows.repartition(self._buckets, SYMBOL) if self.spec.bucketed else rows
        ).write.insertInto(name)
        self._catalogued_batches.add(batch.number)
        if batch.kind == _FULL:
            self._commit(batch)
        elif years := _partition_values(self.location / f"batch={batch.number}"):
            self._commit(batch._replace(first_year=years[0]))
        return self._scan([batch]).filter("NOT removed").select(*self.spec.columns)

    def _claim(self, kind: str) -> _Batch:
        """Reserve the next batch number, so files from a failed write never end up in a later batch."""
        number = self._last_claimed() + 1
        self._mark(_Batch(number, _STARTED))
        return _Batch(number, kind)

    def _commit(self, batch: _Batch) -> None:
        if self._last_claimed() == batch.number:
            self._mark(batch)
        if self._last_claimed() > batch.number:
            raise ConcurrentWriteError(
                f"another job is writing {self.location.uri}; run this one again after it"
            )

    def _scan(self, batches: list[_Batch]) -> DataFrame:
        name = self.create()
        batch_numbers = [batch.number for batch in batches]
        if not self._catalogued_batches.issuperset(batch_numbers):
            self.spark.catalog.recoverPartitions(name)
            self._catalogued_batches.update(batch_numbers)
        partition_filter = col("batch").isin(batch_numbers)
        for batch in batches:
            if batch.end_year < _AFTER_ALL_YEARS:
                partition_filter &= expr(
                    f"batch != {batch.number} OR year < {batch.end_year}"
                )
        return self.spark.table(name).filter(partition_filter)

    def _live_batches(self) -> list[_Batch]:
        """Return the committed batches not entirely superseded by a later full batch, oldest first."""
        live_batches, end_year = [], _AFTER_ALL_YEARS
        for batch in sorted(self._markers(_FULL, _CHANGES, _OFFERS), reverse=True):
            if batch.first_year < end_year:
                live_batches.append(batch._replace(end_year=end_year))
                end_year = batch.first_year if batch.kind == _FULL else end_year
        return live_batches[::-1]

    def _last_claimed(self) -> int:
        return max((marker.number for marker in self._markers(_STARTED)), default=0)

    def _markers(self, *kinds: str) -> list[_Batch]:
        name_parts = [name.split(".") for name in self._marker_folder.names()]
        if any(len(parts) != 3 for parts in name_parts):
            raise RuntimeError(
                f"{self.location.uri} is not partitioned by year; export it and adopt the lake"
            )
        return [
            _Batch(int(number), kind, int(year))
            for number, kind, year in name_parts
            if kind in kinds
        ]

    def _mark(self, batch: _Batch) -> None:
        self._marker(batch).make_empty_file()

    def _marker(self, batch: _Batch) -> Location:
        return self._marker_folder / f"{batch.number}.{batch.kind}.{batch.first_year}"


def _partition_values(folder: Location) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in folder.names() if "=" in name)
