"""Time-series steps: collapse to quarters, lags, growth and percent changes.

Ordered steps take ``keys`` (the entity columns) and an ``order`` column and
never rely on row order. Windows are always partitioned by the keys, so their
work spreads over entities; on a quarterly panel a partition holds at most one
row per quarter of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions import as_col, quarter_end, quarter_start


def ordered_window(keys: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def filled_forward(c: str | Column, w: WindowSpec) -> Column:
    """Last non-null value up to and including the current row."""
    return F.last(as_col(c), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def annualized_growth(c: str | Column, w: WindowSpec, periods_per_year: int = 4) -> Column:
    """``(v / previous row's v) ^ periods - 1``; NULL without a previous row,
    with a null operand or on a zero divisor. No forward filling."""
    c = as_col(c)
    return F.pow(F.try_divide(c, F.lag(c, 1).over(w)), F.lit(float(periods_per_year))) - F.lit(1.0)


def pct_change(c: str | Column, w: WindowSpec, fill: bool = True) -> Column:
    """Change on the previous row: ``v / previous v - 1``.

    With ``fill`` (the default) gaps are first carried forward, so a gap between
    two equal values yields 0. A zero base gives NULL.
    """
    v = filled_forward(c, w) if fill else as_col(c)
    prev = F.lag(v, 1).over(w)
    return F.try_divide(v, prev) - F.lit(1.0)


def with_pct_changes(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order: str,
    suffix: str = "_pct",
    fill: bool = True,
) -> DataFrame:
    """Add ``<column><suffix>`` for each column; all share one window pass."""
    w = ordered_window(keys, order)
    if not fill:
        return df.withColumns({f"{c}{suffix}": pct_change(c, w, fill=False) for c in columns})
    filled = {f"_filled_{c}": filled_forward(c, w) for c in columns}
    out = df.withColumns(filled)
    out = out.withColumns(
        {
            f"{c}{suffix}": F.try_divide(
                F.col(f"_filled_{c}"), F.lag(f"_filled_{c}", 1).over(w)
            )
            - F.lit(1.0)
            for c in columns
        }
    )
    return out.drop(*filled)


def collapse_last(
    readings: DataFrame,
    keys: Sequence[str],
    date_col: str = "obs_date",
    value_col: str = "value",
) -> DataFrame:
    """Last non-null reading of each calendar quarter, dated at quarter end.

    One row per ``(keys..., quarter_end)`` that has a reading: ``value`` is the
    reading with the latest date in the quarter and ``last_obs_date`` that date.
    Null readings are dropped first, so a missing value never hides an earlier
    one. The reading dates are unique within a key, which makes the choice exact.
    """
    present = readings.where(F.col(value_col).isNotNull())
    q = present.withColumn("_q", quarter_start(date_col))
    out = q.groupBy(*keys, "_q").agg(
        F.max_by(F.col(value_col), F.col(date_col)).alias(value_col),
        F.max(date_col).alias("last_obs_date"),
    )
    return out.select(
        *keys,
        quarter_end("_q").alias("quarter_end"),
        "last_obs_date",
        value_col,
    )


def group_mean(c: str | Column, keys: Sequence[str], group: str) -> Column:
    """The group's mean on each of its rows; a null group key gets NULL."""
    c = as_col(c)
    return F.when(F.col(group).isNotNull(), F.avg(c).over(Window.partitionBy(*keys, group)))
