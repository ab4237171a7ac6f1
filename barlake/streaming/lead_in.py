"""Lookback windows that limit how much history is read to recompute the results affected by a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, when

from barlake.operators.keys import repartition_by_bucket
from barlake.schemas import SYMBOL
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.scopes import Since
from barlake.sources.scratch import materialize

_LOOKBACK_DAYS_PER_CLOSE = 2
_LOOKBACK_BUFFER_DAYS = 14


def get_lookback_start_dates(
    bars_table: KeyedTable, affected_df: DataFrame, min_closes: int
) -> DataFrame:
    """Return a ``read_from`` date per symbol that covers ``min_closes`` non-null closes before ``touched_on``.

    Checks a conservative lookback window. If it has too few closes, ``read_from`` is null, meaning the full history.
    """
    lookback_df = affected_df.withColumn(
        "read_from",
        date_sub(
            "touched_on", _LOOKBACK_DAYS_PER_CLOSE * min_closes + _LOOKBACK_BUFFER_DAYS
        ),
    )
    recent_df = bars_table.read(Since(lookback_df, "read_from")).join(
        repartition_by_bucket(lookback_df, bars_table.stored_buckets()), SYMBOL
    )
    has_enough_closes = (
        expr("count_if(date < touched_on AND close_price IS NOT NULL)") >= min_closes
    )
    start_dates_df = recent_df.groupBy(SYMBOL, "touched_on").agg(
        when(has_enough_closes, F.min("read_from")).alias("read_from")
    )
    return materialize(start_dates_df)
