"""Row filters that prune keyed table scans."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, col

from barlake.operators.keys import (
    MAX_LITERAL_VALUES,
    isin_if_small,
    repartition_by_bucket,
    pruning_filter,
)
from barlake.operators.skew import join_lookup
from barlake.schemas import SYMBOL


class Scope:
    """Filter for table rows that match any of the given ``rows`` on a single key ``column``."""

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        self.keys = rows.select(column).distinct()

    @cached_property
    def scan_filter(self) -> Column:
        """File-pruning predicate, computed once and reused across tables."""
        return pruning_filter(self.keys, self.column)

    def select(self, table_df: DataFrame, num_buckets: int | None) -> DataFrame:
        """Filter the table to this scope, without shuffling it if it is bucketed by symbol into ``num_buckets``."""
        pruned_df = table_df.filter(self.scan_filter)
        if num_buckets and self.column == SYMBOL:
            return pruned_df.join(
                repartition_by_bucket(self.keys, num_buckets), SYMBOL, "left_semi"
            )
        return join_lookup(pruned_df, self.keys, [self.column], "left_semi")


class Since(Scope):
    """Filter for each symbol's rows from ``start`` onward (all if null), in a table keyed by symbol and date."""

    def __init__(self, start_per_symbol_df: DataFrame, start: str):
        super().__init__(start_per_symbol_df, SYMBOL)
        self.keys = start_per_symbol_df.select(SYMBOL, col(start).alias("since"))

    @cached_property
    def scan_filter(self) -> Column:
        first_year = min(self._first_years.values(), default=0)
        return isin_if_small(SYMBOL, list(self._first_years)) & (
            col("year") >= first_year
        )

    def select(self, table_df: DataFrame, num_buckets: int | None) -> DataFrame:
        df = self._scanned(table_df).join(
            repartition_by_bucket(self.keys, num_buckets) if num_buckets else self.keys,
            SYMBOL,
        )
        return df.filter("since IS NULL OR date >= since")

    @cached_property
    def _first_years(self) -> dict[str, int]:
        """Start year by symbol, limited to the symbols with the earliest start dates."""
        earliest_rows = self.keys.orderBy(asc_nulls_first("since")).take(
            MAX_LITERAL_VALUES + 1
        )
        return {
            row[SYMBOL]: row.since.year if row.since else 0 for row in earliest_rows
        }

    def _scanned(self, table_df: DataFrame) -> DataFrame:
        """Prune the table, using a separate bucket-pruned scan for years that only a few of many symbols need."""
        pruned_df = table_df.filter(self.scan_filter)
        cutoff_year = max(self._first_years.values(), default=0)
        early_symbols = [
            symbol for symbol, year in self._first_years.items() if year < cutoff_year
        ]
        if not early_symbols or len(self._first_years) <= MAX_LITERAL_VALUES:
            return pruned_df
        is_recent = col("year") >= cutoff_year
        # Spark only preserves bucketing across a union if each side re-aliases the bucket column.
        recent_df, older_df = (
            pruned_df.filter(predicate).withColumnRenamed(SYMBOL, "symbol")
            for predicate in (is_recent, ~is_recent & col(SYMBOL).isin(early_symbols))
        )
        return recent_df.union(older_df).withColumnRenamed("symbol", SYMBOL)
