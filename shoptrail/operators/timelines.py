"""Skew-resistant, order-dependent operators that avoid sorting all of a key's rows in a single task.

A window partitioned by session sends all of a crawler's actions to one task. These operators partition by
key and time slice instead, and exchange only boundary rows or partial aggregates between slices.
Callers must first deduplicate or aggregate rows that tie in the ordering, so duplicates cannot skew a slice.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shoptrail.functions import clock


def with_lead_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    offset_specs: Mapping[str, tuple[str, int]],
    slice_seconds: Sequence[int] = (clock.HOUR,),
) -> DataFrame:
    """Add ``lead`` and ``lag`` columns computed over each key's rows.

    ``offset_specs`` maps each output column to (source column, offset), where a negative offset means ``lag``.
    The result is null if the offset falls outside the key's rows. ``order`` must start with a timestamp and
    have no ties, and the source columns must not contain nulls.

    Most rows are resolved within their own slice. Only boundary rows are reprocessed with the next larger
    size in ``slice_seconds`` (each a multiple of the previous one), and finally with a window over the whole key.
    """
    max_offset = max(abs(offset) for _, offset in offset_specs.values())
    columns = df.columns

    def apply_offsets(
        unresolved: DataFrame, partition_exprs: Sequence[str]
    ) -> DataFrame:
        window = f"OVER (PARTITION BY {', '.join(partition_exprs)} ORDER BY {', '.join(order)})"
        offset_exprs = []
        for name, (column, offset) in offset_specs.items():
            value = (
                f"{'lead' if offset > 0 else 'lag'}({column}, {abs(offset)}) {window}"
            )
            offset_exprs.append(
                f"{value} AS {name}"
                if unresolved is df
                else f"coalesce({name}, {value}) AS {name}"
            )
        is_interior = f"lag(true, {max_offset}, false) {window} AND lead(true, {max_offset}, false) {window} AS inside"
        return unresolved.selectExpr(*columns, *offset_exprs, is_interior)

    resolved_dfs, unresolved = [], df
    for seconds in slice_seconds:
        sliced = apply_offsets(
            unresolved, [*keys, f"floor(unix_seconds({order[0]}) / {seconds})"]
        )
        resolved_dfs.append(sliced.where("inside"))
        unresolved = sliced.where("NOT inside")
    return reduce(DataFrame.union, resolved_dfs, apply_offsets(unresolved, keys)).drop(
        "inside"
    )


def with_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    window_size: int,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add rolling sums over the current tick and the preceding ``window_size - 1`` ticks.

    ``df`` must have one row per key and integer ``tick_col``. ``sum_cols`` maps output to source columns.
    Rows at the end of a slice are replicated into the next one. Intended for windows of up to a few hundred ticks.
    """
    slice_size = 60 * window_size
    own_slice = f"floor({tick_col} / {slice_size})"
    last_slice = f"floor(({tick_col} + {window_size - 1}) / {slice_size})"
    window = (
        f"OVER (PARTITION BY {', '.join(keys)}, slice ORDER BY {tick_col}"
        f" RANGE BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW)"
    )
    return (
        df.selectExpr("*", f"explode(sequence({own_slice}, {last_slice})) AS slice")
        .selectExpr(
            "*",
            *(f"sum({column}) {window} AS {name}" for name, column in sum_cols.items()),
        )
        .where(f"slice = {own_slice}")
        .drop("slice")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    value_col: str,
    output_col: str,
    slice_ticks: int,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, ordered by ``tick_col`` and including the current tick.

    It is computed as the running sum within the row's slice plus the totals of all earlier slices.
    """
    sliced = df.selectExpr("*", f"floor({tick_col} / {slice_ticks}) AS slice")
    slice_totals = sliced.groupBy(*keys, "slice").agg(F.sum(value_col).alias("total"))
    cumulative_total = F.sum("total").over(Window.partitionBy(*keys).orderBy("slice"))
    slice_offsets = slice_totals.select(
        *keys, "slice", (cumulative_total - col("total")).alias("opening")
    )
    sum_within_slice = F.sum(value_col).over(
        Window.partitionBy(*keys, "slice").orderBy(tick_col)
    )
    result = sliced.join(slice_offsets, [*keys, "slice"]).withColumn(
        output_col, col("opening") + sum_within_slice
    )
    return result.drop("slice", "opening")


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], lookback: int
) -> DataFrame:
    """Join each left row to the latest ``mark`` for its key from 0 to ``lookback`` seconds earlier.

    Both sides must have a ``second`` column in epoch seconds. ``right`` must have one row per key and second,
    with a non-null ``mark`` value. Unmatched left rows are dropped.

    Matches are computed on a timeline with at most one row per key and second and then joined back to
    ``left``, which avoids a many-to-many range join.
    """
    join_keys = [*keys, "second"]
    timeline = (
        left.selectExpr(*join_keys, "true AS probed")
        .unionByName(right.select(*join_keys, "mark"), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(expr("bool_or(probed) AS probed"), expr("max(mark) AS mark"))
    )
    slice_size = 4 * max(lookback, 1)
    own_slice = f"floor(second / {slice_size})"
    last_slice = (
        f"if(mark IS NULL, {own_slice}, floor((second + {lookback}) / {slice_size}))"
    )
    window = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join(keys)}, slice ORDER BY second)"
    )
    matches = (
        timeline.selectExpr(
            "*", f"explode(sequence({own_slice}, {last_slice})) AS slice"
        )
        .selectExpr(
            "* EXCEPT (mark)",
            f"last(mark) {window} AS latest",
            f"last(if(mark IS NULL, NULL, second)) {window} AS marked_at",
        )
        .where(f"probed AND slice = {own_slice} AND second - marked_at <= {lookback}")
        .selectExpr(*join_keys, "latest AS mark")
    )
    return left.join(matches, join_keys)


def count_funnel_steps(
    events: DataFrame, key: str, time_col: str, step_col: str, funnel: Sequence[int]
) -> DataFrame:
    """Return each key's ``start_time`` and the number of ``funnel`` steps it completed in order, as ``reached``.

    Events are ordered by ``time_col``, then ``step_col``, and deduplicated on both. Other events may occur
    between steps. Each hour is reduced to a state transition table that maps the steps completed before that
    hour to the steps completed after it. Each key's tables are then applied in chronological order.
    """
    distinct_steps = sorted(set(funnel))
    # Encode each event as a small integer that sorts by second of the hour, then by index in ``distinct_steps``.
    step_index = f"CASE {step_col} {' '.join(f'WHEN {value} THEN {index}' for index, value in enumerate(distinct_steps))} END"
    encoded_event = f"int(pmod(unix_seconds({time_col}), {clock.HOUR})) * {len(distinct_steps)} + {step_index}"
    hourly_events = events.groupBy(
        key, clock.tick(time_col, clock.HOUR).alias("slice")
    ).agg(
        F.min(time_col).alias("start_time"),
        expr(f"sort_array(collect_set({encoded_event})) AS seen"),
    )
    funnel_indices = ", ".join(str(distinct_steps.index(step)) for step in funnel)
    transitions = expr(
        f"transform(sequence(0, {len(funnel)}), before -> aggregate(seen, before,"
        f" (done, event) -> done + int(event % {len(distinct_steps)} <=> get(array({funnel_indices}), done))))"
    )

    sorted_transitions = "sort_array(collect_list(struct(slice, advance)))"
    steps_reached = expr(
        f"aggregate({sorted_transitions}, 0, (done, hour) -> hour.advance[done]) AS reached"
    )
    return (
        hourly_events.withColumn("advance", transitions)
        .groupBy(key)
        .agg(expr("min(start_time) AS start_time"), steps_reached)
    )
