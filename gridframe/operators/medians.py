"""Exact medians that, unlike Spark's `median`, never hold a group's values in memory."""

from pyspark.sql import DataFrame

from gridframe.operators.groups import GroupWindows


def with_median_weight(
    histogram: DataFrame, windows: GroupWindows, value_col: str, count_col: str
) -> DataFrame:
    """Add `median_weight`, each distinct value's weight in its group's median: 1, 0.5 or 0."""
    cumulative = windows.with_sum_before(histogram, [value_col], "_n_below", count_col)
    with_totals = windows.with_totals(cumulative, _n_all=f"sum({count_col})")
    middle_rank_flags = (
        f"int({rank} >= _n_below AND {rank} < _n_below + {count_col})"
        for rank in ("(_n_all - 1) div 2", "_n_all div 2")
    )
    return with_totals.selectExpr(
        *histogram.columns, f"({' + '.join(middle_rank_flags)}) / 2 AS median_weight"
    )


def median(value_col: str) -> str:
    """Return a SQL aggregate that computes the median from the output of `with_median_weight`."""
    return f"sum({value_col} * median_weight)"
