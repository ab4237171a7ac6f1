"""Mix sources to target weights with exact word counts, using only DataFrame functions.

Each source gets a word budget. The source is repeated for as many full epochs as fit, and the remaining
budget is allocated to its documents in hash order, using prefix sums to find the cutoff. The hash space is
split into ranges that are summed independently, so no task has to sort an entire source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_substr,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from barlake.llm.documents import unpack_rows
from barlake.operators.ranking import with_row_numbers, with_running_total
from barlake.operators.skew import broadcast_if_small, join_lookup
from barlake.sources.scratch import materialize

_SPACE = r"\x20\x09-\x0D"

# Enough hash ranges per shuffle partition to balance tasks even when there is only one source.
_RANGES_PER_PARTITION = 8

# Ranges above this row count (e.g. skewed by duplicate rows) are sorted across multiple tasks.
_MAX_RANGE_ROWS = 500_000

_RANGE = ["origin", "range"]


@dataclass(frozen=True)
class MixSettings:
    """Mixing options: ``share`` is the ratio of mix to corpus words; ``max_epochs`` caps each source's epochs."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = with_row_numbers(
        materialize(docs.select("source").distinct()), [], [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return sources.select(
        "source", weights[(col("place") - 1) % len(weight_cycle)].alias("weight")
    )


def build_mix_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and word counts: ``size``, ``source_size``, ``target``, ``taken``.

    Words are allocated to sources in proportion to ``weight``; sources with no positive weight contribute
    nothing. Any budget a source cannot fill within ``max_epochs`` is redistributed to the others. Per source,
    ``taken`` (which includes repeats) sums to the rounded target. A null source is treated as a regular
    source, and null text has zero words. Duplicate rows are counted separately, and the result is
    deterministic. Other columns are ignored, and empty input returns an empty result.
    """
    rows = materialize(_with_sampling_columns(docs, struct("doc_id"), settings.seed))
    ranges = _compute_range_budgets(rows, weights, settings)
    joined = _with_running_total(rows, ranges).join(broadcast_if_small(ranges), _RANGE)
    return joined.select(
        "row.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        _allocated_words(),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Build the mix described by ``build_mix_plan``, emitting each full row once per epoch that includes it.

    At most one row per source is truncated, at the word where the budget runs out. Texts with no words are dropped.
    Range-level prefix sums resolve all but each source's cutoff range, so only rows in that range are sorted.
    """
    rows = _with_sampling_columns(docs, struct("*"), settings.seed)
    cutoffs = materialize(
        _find_cutoff_ranges(_compute_range_budgets(rows, weights, settings))
    )
    joined = join_lookup(
        rows,
        cutoffs.withColumnRenamed("range", "last_range"),
        ["origin"],
        "inner",
        counts=cutoffs,
    )
    full_row_words = expr("(epochs + int(range < last_range)) * size AS taken")
    full_rows = joined.filter("range != last_range").select(
        "row", "size", full_row_words
    )
    cutoff_rows = _with_running_total(
        joined.filter("range = last_range"), cutoffs
    ).select("row", "size", _allocated_words())
    return _repeat_for_epochs(full_rows.union(cutoff_rows))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null sources match in an equi-join."""
    return struct("source").alias("origin")


def _with_sampling_columns(docs: DataFrame, payload: Column, seed: int) -> DataFrame:
    """Return the payload ``row``, source key ``origin``, word count ``size``, sort hash ``draw`` and its ``range``."""
    num_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    word_count = coalesce(regexp_count("text", lit(f"[^{_SPACE}]+")), lit(0)).cast(
        "long"
    )
    sort_hash = shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long"), "text"), 1
    )
    rows = docs.select(
        payload.alias("row"),
        _null_safe_source_key(),
        word_count.alias("size"),
        sort_hash.alias("draw"),
    )
    return rows.withColumn("range", shiftright("draw", 63 - num_ranges.bit_length()))


def _compute_range_budgets(
    rows: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each range's row count (``rows``), starting word ``offset`` and source budget.

    The budget is expressed as a number of full ``epochs`` plus a remainder of ``rest`` words.
    """
    totals = materialize(
        rows.groupBy(*_RANGE).agg(
            F.sum("size").alias("words"), count("*").alias("rows")
        )
    )
    targets = _allocate_source_targets(
        totals.groupBy("origin").agg(F.sum("words").alias("source_size")),
        weights,
        settings,
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    budgets = targets.withColumns(
        {
            "epochs": call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
    )
    offset = F.sum("words").over(Window.partitionBy("origin").orderBy("range")) - col(
        "words"
    )
    return totals.select(*_RANGE, "rows", offset.alias("offset")).join(
        budgets, "origin"
    )


def _find_cutoff_ranges(ranges: DataFrame) -> DataFrame:
    """Return the range where each source's budget runs out, with the source's total row ``count``."""
    cutoff = max_by(struct("*"), when(col("offset") <= col("rest"), col("range")))
    return (
        ranges.groupBy("origin")
        .agg(cutoff.alias("last"), F.sum("rows").alias("count"))
        .select("last.*", "count")
    )


def _with_running_total(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a ``running_total`` of ``size`` within each range, ordered by ``draw``."""
    window = (
        Window.partitionBy(*_RANGE)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.sum("size").over(window)
    hot_keys = ranges.filter(col("rows") > _MAX_RANGE_ROWS).select(*_RANGE)
    if hot_keys.isEmpty():
        return rows.withColumn("running_total", running_total)
    regular, skewed = (
        rows.join(broadcast_if_small(hot_keys), _RANGE, how)
        for how in ("left_anti", "left_semi")
    )
    skewed_with_id = materialize(
        skewed.withColumn("tie", monotonically_increasing_id())
    )
    summed = with_running_total(
        skewed_with_id, _RANGE, ["draw", "tie"], col("size")
    ).drop("tie", "group_total")
    return regular.withColumn("running_total", running_total).unionByName(summed)


def _allocated_words() -> Column:
    """Compute a row's allocated words: its full epochs plus what it gets of the remainder after preceding rows."""
    words_before = col("offset") + col("running_total") - col("size")
    remaining_budget = greatest(col("rest") - words_before, lit(0))
    return (col("epochs") * col("size") + least("size", remaining_budget)).alias(
        "taken"
    )


def _repeat_for_epochs(allocations: DataFrame) -> DataFrame:
    """Repeat each ``row`` to reach ``taken`` words, truncating the last copy if necessary."""
    epochs = when(col("taken") > 0, expr("sequence(0, int((taken - 1) DIV size))"))
    repeated = allocations.withColumn("epoch", explode(epochs))
    remaining_words = expr("taken - epoch * size")
    text = col("row.text")
    prefix_pattern = format_string(
        f"^(?:[{_SPACE}]*+[^{_SPACE}]++){{%d}}+", remaining_words
    )
    truncated = when(
        remaining_words < col("size"), regexp_substr(text, prefix_pattern)
    ).otherwise(text)
    return unpack_rows(repeated, text=truncated)


def _allocate_source_targets(
    source_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until the capped sources fill the mix."""
    weighted = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        source_sizes.join(weighted, "origin", "left").fillna({"weight": 0.0})
    )
    cap = col("source_size") * settings.max_epochs
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        # Decimal sums are order-independent, which keeps word counts deterministic across runs.
        total, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_level = (
            (settings.share * total - capped_total) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                least(col("weight") * level, cap).alias("target"),
            )
        level = next_level
