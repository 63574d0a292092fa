"""Skew-aware window operations and joins.

`HotKeys` counts the rows per key and records the keys that are too large for one task. An operator
defines its logic once, against the `GroupWindows` interface, and `HotKeys.per_group` runs it with
plain windows on the non-hot keys and with `SkewedGroupWindows` on the hot ones. Both return the
same rows, so the list of hot keys affects only partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, spark_partition_id

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.runtime import (
    repartition_for_compute,
    repartition_by_row_count,
    materialize,
    max_group_rows,
    get_shuffle_partitions,
    create_local_dataframe,
)

# Caps the list of hot keys, which is broadcast. An excluded key is smaller than every listed one,
# so it holds under 1/100,000 of the rows and is processed as a non-hot key.
MAX_HOT_KEYS = 100_000

# Assumes rows of a few numeric columns, so at most about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Salts are hash-partitioned and may collide; several small salt buckets per task balance the load.
_SHARES_PER_TASK = 4

# The number of bits in a bigint, so that a key's salts can be aggregated into a single bitmask.
_FIXED_SALTS = 64

_EARLIER_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a broadcast semi join on `keys_df` to shrink the input of a later join.

    If `keys_df` is too large to broadcast, `df` is returned unchanged.
    """
    if keys_df.count() > MAX_BROADCAST_ROWS:
        return df
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows of a narrow DataFrame and add a broadcast hint if it is small enough."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_salted_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **totals: str,
) -> DataFrame:
    """Add group aggregates to each row, keeping the groups whose aggregates satisfy `having`.

    Rows are partially aggregated before the shuffle, and the results are joined back on a salt
    hashed from the `spread_by` columns, so no task receives a whole group and no hot key detection
    is needed. `df` is read twice. Rows with a null key are dropped.
    """
    salted = df.selectExpr("*", f"pmod(hash({spread_by}), {_FIXED_SALTS}) AS _salt")
    replicated_aggs = (
        salted.groupBy(*keys)
        .agg(*aliased_columns(**totals, _salts="bit_or(shiftleft(1L, _salt))"))
        .filter(having)
        .selectExpr("*", f"explode(sequence(0, {_FIXED_SALTS - 1})) AS _salt")
        .filter("getbit(_salts, _salt) = 1")
    )
    return salted.join(replicated_aggs, [*keys, "_salt"]).select(*df.columns, *totals)


def _over_clause(
    keys: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    order_by = f"ORDER BY {sql_list(order)}" if order else ""
    return f"OVER (PARTITION BY {sql_list(keys)} {order_by} {frame})"


class GroupWindows:
    """Window operations on groups that each fit in one task. Chained calls share one shuffle."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def spread(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Repartition before a row-expanding step, where Spark would coalesce to too few tasks."""
        return repartition_for_compute(df, *self.keys).sortWithinPartitions(
            *self.keys, *order
        )

    def bounded(self, df: DataFrame) -> DataFrame:
        """Repartition before a sort, scaling the partition count with the row count."""
        return repartition_by_row_count(df, *self.keys)

    def without_copies(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Deduplicate on the group keys and the `order` columns."""
        return self.with_previous(df, order, []).select(df.columns)

    def with_totals(self, df: DataFrame, **totals: str) -> DataFrame:
        """Add group aggregates to each row. Each expression must be a single aggregate call."""
        window = _over_clause(self.keys)
        return df.selectExpr(
            "*", *(f"{sql} {window} AS {name}" for name, sql in totals.items())
        )

    def with_previous(
        self, df: DataFrame, order: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Deduplicate, and add the previous row's `order` and `columns` as `previous_<name>`."""
        is_duplicate = " AND ".join(f"previous_{name} <=> {name}" for name in order)
        return self._shifted(df, order, columns, "lag", "previous").filter(
            f"NOT ({is_duplicate})"
        )

    def with_next(
        self, df: DataFrame, order: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Add the next row's `order` and `columns` as `next_<name>`. Rows must be distinct."""
        return self._shifted(df, order, columns, "lead", "next")

    def with_rank(self, df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
        """Add a zero-based row number within each group."""
        return self.with_sum_before(df, order, name, "1")

    def with_sum_before(
        self, df: DataFrame, order: Sequence[str], name: str, value: str
    ) -> DataFrame:
        """Add the running sum of `value` over the group's preceding rows, 0 if there are none."""
        summed = self._running(df, order, name, "sum", value)
        return summed.withColumn(name, expr(f"coalesce({name}, 0)"))

    def with_max_before(
        self, df: DataFrame, order: Sequence[str], name: str, value: str
    ) -> DataFrame:
        """Add the maximum of `value` over the group's preceding rows, null if there are none."""
        return self._running(df, order, name, "max", value)

    def _shifted(
        self,
        df: DataFrame,
        order: Sequence[str],
        columns: Sequence[str],
        shift: str,
        prefix: str,
    ) -> DataFrame:
        window = _over_clause(self.keys, order)
        shifted = (
            f"{shift}({name}) {window} AS {prefix}_{name}"
            for name in (*order, *columns)
        )
        return df.selectExpr("*", *shifted)

    def _running(
        self, df: DataFrame, order: Sequence[str], name: str, agg_func: str, value: str
    ) -> DataFrame:
        window = _over_clause(self.keys, order, _EARLIER_ROWS)
        return df.selectExpr("*", f"{agg_func}({value}) {window} AS {name}")


class SkewedGroupWindows(GroupWindows):
    """Window operations on at most `MAX_HOT_KEYS` groups of any size.

    Each group is range-partitioned by its sort order. One window runs within each range, and a
    second window over one summary row per range carries state across partition boundaries.
    """

    def __init__(self, keys: Sequence[str]):
        super().__init__(keys)
        self._range_keys = [*keys, "_range"]

    def spread(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        return repartition_for_compute(df, *self.keys, *order)

    def bounded(self, df: DataFrame) -> DataFrame:
        return df

    def without_copies(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        return df.dropDuplicates([*self.keys, *order])

    def with_totals(self, df: DataFrame, **totals: str) -> DataFrame:
        df = materialize(df)
        aggregates = df.groupBy(self.keys).agg(*aliased_columns(**totals))
        return df.join(broadcast(aggregates), self.keys)

    def with_previous(
        self, df: DataFrame, order: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        return self._shifted(
            self.without_copies(df, order), order, columns, "lag", "previous"
        )

    def _shifted(
        self,
        df: DataFrame,
        order: Sequence[str],
        columns: Sequence[str],
        shift: str,
        prefix: str,
    ) -> DataFrame:
        names = [*order, *columns]
        values = f"struct({sql_list(names)})"
        boundary_agg = "max_by" if shift == "lag" else "min_by"
        ranges = self._ranges_with_carry(
            df,
            order,
            summary=f"{boundary_agg}({values}, struct({sql_list(order)}))",
            carry=f"{shift}(_summary) {_over_clause(self.keys, ['_range'])}",
        )
        local_expr = f"{shift}({values}) {_over_clause(self._range_keys, order)}"
        return ranges.selectExpr(
            "*", f"coalesce({local_expr}, _carry) AS _shifted"
        ).selectExpr(
            *df.columns, *(f"_shifted.{name} AS {prefix}_{name}" for name in names)
        )

    def _running(
        self, df: DataFrame, order: Sequence[str], name: str, agg_func: str, value: str
    ) -> DataFrame:
        ranges = self._ranges_with_carry(
            df,
            order,
            summary=f"{agg_func}({value})",
            carry=f"{agg_func}(_summary) {_over_clause(self.keys, ['_range'], _EARLIER_ROWS)}",
        )
        local_expr = f"{agg_func}({value}) {_over_clause(self._range_keys, order, _EARLIER_ROWS)}"
        merge_expr = (
            "_inside + _carry" if agg_func == "sum" else "greatest(_inside, _carry)"
        )
        return ranges.selectExpr("*", f"{local_expr} AS _inside").selectExpr(
            *df.columns, f"coalesce({merge_expr}, _inside, _carry) AS {name}"
        )

    def _ranges_with_carry(
        self, df: DataFrame, order: Sequence[str], summary: str, carry: str
    ) -> DataFrame:
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.keys, *order
        )
        # Spark samples to choose range boundaries, so materialize before reading the ranges twice.
        ranges = materialize(partitioned.withColumn("_range", spark_partition_id()))
        summaries = ranges.groupBy(self._range_keys).agg(
            *aliased_columns(_summary=summary)
        )
        carries = summaries.select(*self._range_keys, *aliased_columns(_carry=carry))
        return ranges.join(carries.hint("shuffle_hash"), self._range_keys)


GroupTransform = Callable[[DataFrame, GroupWindows], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The keys that have more than `spark.gridframe.maxGroupRows` rows. Truthy if there are any."""

    keys: Sequence[str]
    _table: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], size: str = "count(*)"
    ) -> "HotKeys":
        """Detect the hot keys in `df`. This triggers a job that reads only the key columns.

        `size` is the aggregate expression for a key's row count; override it for packed tables.
        """
        spark = df.sparkSession
        threshold = max_group_rows(spark)
        n_tasks = (
            f"int(least(ceil(size / {threshold}), {get_shuffle_partitions(spark)}))"
        )
        hot_keys_df = (
            df.groupBy(*keys)
            .agg(*aliased_columns(size=size))
            .filter(f"size > {threshold}")
            .orderBy(desc("size"))
            .limit(MAX_HOT_KEYS)
            .selectExpr(
                *(f"{key} AS _hot_{key}" for key in keys),
                f"{_SHARES_PER_TASK} * {n_tasks} AS _n_shares",
            )
        )
        rows = hot_keys_df.collect()
        return cls(
            keys,
            (
                create_local_dataframe(spark, rows, hot_keys_df.schema.toDDL())
                if rows
                else None
            ),
        )

    def __bool__(self) -> bool:
        return self._table is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows with non-hot keys and the rows with hot keys."""
        if not self:
            return df, df.limit(0)
        return self._matched(df, "left_anti"), self._matched(df, "left_semi")

    def refined(self, df: DataFrame, *extra_keys: str) -> "HotKeys":
        """Detect the hot keys of a finer grouping of the same rows, searching only hot groups."""
        keys = [*self.keys, *extra_keys]
        return (
            HotKeys.of(self._matched(df, "left_semi"), keys) if self else HotKeys(keys)
        )

    def per_group(self, df: DataFrame, func: GroupTransform) -> DataFrame:
        """Apply `func` separately to the non-hot and hot keys' rows, and union the results."""
        if not self:
            return func(df, GroupWindows(self.keys))
        non_hot_df, hot_df = self.split(df)
        return func(non_hot_df, GroupWindows(self.keys)).unionByName(
            func(hot_df, SkewedGroupWindows(self.keys))
        )

    def computed_once(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if `per_group` would read it twice."""
        return materialize(df) if self else df

    def spread(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Repartition before a row-expanding step, colocating the rows of each non-hot key."""
        return self.per_group(df, lambda subset, windows: windows.spread(subset, order))

    def without_copies(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Deduplicate on the keys and the `order` columns."""
        return self.per_group(
            df, lambda subset, windows: windows.without_copies(subset, order)
        )

    def with_totals(self, df: DataFrame, **totals: str) -> DataFrame:
        """Add per-key aggregates to each row."""
        return self.per_group(
            df, lambda subset, windows: windows.with_totals(subset, **totals)
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join to a `lookup` with one row per key, salting the hot keys."""
        if not self:
            return df.join(lookup, self.keys, how)
        salted = self.salted(df, spread_by, "_salt")
        replicated = self.replicated(lookup, "_salt")
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    def salted(self, df: DataFrame, spread_by: str, name: str) -> DataFrame:
        """Add a salt column: a hash bucket of the `spread_by` columns for hot keys, otherwise 0."""
        return self._with_salt(
            df, f"coalesce(pmod(hash({spread_by}), _n_shares), 0)", name
        )

    def salted_in_bounded_tasks(
        self, df: DataFrame, spread_by: str, name: str
    ) -> DataFrame:
        """Apply `salted`, then `repartition_by_row_count` for a join on the keys and the salt."""
        # Spark drops a constant salt from the join keys, and would then shuffle a second time.
        keys = [*self.keys, name] if self else self.keys
        return repartition_by_row_count(self.salted(df, spread_by, name), *keys)

    def replicated(self, df: DataFrame, name: str) -> DataFrame:
        """Replicate each row once for every salt that `salted` can assign to its key."""
        return self._with_salt(
            df, "explode(sequence(0, coalesce(_n_shares, 1) - 1))", name
        )

    def _with_salt(self, df: DataFrame, salt_expr: str, name: str) -> DataFrame:
        if not self:
            return df.selectExpr("*", f"0 AS {name}")
        return self._matched(df, "left").selectExpr(
            *df.columns, f"{salt_expr} AS {name}"
        )

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = " AND ".join(f"{key} <=> _hot_{key}" for key in self.keys)
        return df.join(broadcast(self._table), expr(join_condition), how)
