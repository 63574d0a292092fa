"""Test that hot keys are distributed across tasks without changing results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, nullifzero, spark_partition_id

from gridframe.operators import groups
from gridframe.operators.groups import (
    GroupWindows,
    HotKeys,
    prefilter_by_keys,
    with_salted_aggregates,
)
from tests.support.plans import get_executed_plan
from tests.support.tables import collect_sorted_rows

OPERATIONS = {
    "copies": lambda df, windows: windows.without_copies(df.union(df), ["place"]),
    "totals": lambda df, windows: windows.with_totals(
        df, n="count(value)", last="max_by(value, place)"
    ),
    "previous": lambda df, windows: windows.with_previous(
        df.union(df), ["place"], ["value"]
    ),
    "next": lambda df, windows: windows.with_next(df, ["place"], ["value"]),
    "rank": lambda df, windows: windows.with_rank(df, ["place"], "rank"),
    "sum": lambda df, windows: windows.with_sum_before(
        df, ["place"], "before", "value"
    ),
    "max": lambda df, windows: windows.with_max_before(
        df, ["place"], "before", "value"
    ),
}


@pytest.fixture(scope="module")
def rows(limited) -> DataFrame:
    """Return a skewed DataFrame in which key 0 holds half of the rows.

    The `place` sort key is sparse, and `value` contains a long run of nulls.
    """
    session = limited(100)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session.range(2000).selectExpr(
        "if(id % 2 = 0, 0, id % 100) AS key",
        "id * id * 1000 - 5000 AS place",
        "if(id BETWEEN 300 AND 1500 OR id % 7 = 0, NULL, id * 31 % 97) AS value",
    )


def get_max_task_fraction(df: DataFrame) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("name", OPERATIONS)
def test_split_groups_match_plain_window(rows, name):
    split_df = HotKeys.of(rows, ["key"]).per_group(rows, OPERATIONS[name])
    baseline_df = OPERATIONS[name](rows, GroupWindows(["key"]))

    assert collect_sorted_rows(split_df, *baseline_df.columns) == collect_sorted_rows(
        baseline_df
    )
    assert (
        get_max_task_fraction(split_df)
        < 0.3
        < 0.5
        <= get_max_task_fraction(baseline_df)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(rows, how):
    lookup_df = rows.sparkSession.range(90).selectExpr("id AS key", "-id AS answer")
    salted_df = HotKeys.of(rows, ["key"]).join(rows, lookup_df, "place", how)
    baseline_df = rows.join(lookup_df, "key", how)

    assert collect_sorted_rows(salted_df) == collect_sorted_rows(baseline_df)
    assert (
        get_max_task_fraction(salted_df)
        < 0.3
        < 0.5
        <= get_max_task_fraction(baseline_df)
    )


def test_salted_join_handles_null_hot_key(rows):
    null_key_df = rows.withColumn("key", nullifzero("key"))
    lookup_df = rows.sparkSession.range(90).selectExpr("id AS key", "-id AS answer")
    joined_df = HotKeys.of(null_key_df, ["key"]).join(
        null_key_df, lookup_df, "place", "left"
    )
    assert joined_df.count() == 2000 and get_max_task_fraction(joined_df) < 0.3


def test_keys_beyond_max_hot_keys_are_still_processed(rows, monkeypatch):
    monkeypatch.setattr(groups, "MAX_HOT_KEYS", 1)
    all_hot_df = rows.withColumn("key", expr("key % 3"))
    split_df = HotKeys.of(all_hot_df, ["key"]).per_group(all_hot_df, OPERATIONS["rank"])
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        OPERATIONS["rank"](all_hot_df, GroupWindows(["key"]))
    )


def test_only_keys_above_row_limit_are_hot(rows):
    hot_keys = HotKeys.of(rows, ["key"])
    assert hot_keys and hot_keys.refined(rows, "value")
    assert not hot_keys.refined(rows, "place") and not HotKeys.of(
        rows.filter("key > 0"), ["key"]
    )


@pytest.mark.parametrize(("n_keys", "n_rows"), [(50, 1500), (51, 2000)])
def test_prefilter_broadcasts_keys_only_within_threshold(
    rows, monkeypatch, n_keys, n_rows
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 50)
    filtered_df = prefilter_by_keys(rows, rows.sparkSession.range(n_keys).toDF("key"))
    assert (filtered_df.count(), "Broadcast" in get_executed_plan(filtered_df)) == (
        n_rows,
        n_keys <= 50,
    )


def test_salted_aggregates_are_added_to_every_row_in_group(spark):
    df = spark.range(1003).selectExpr("id", "if(id > 1000, NULL, id div 1000) AS k")

    result_df = with_salted_aggregates(
        df, ["k"], "id", having="n > 1", n="count(*)", top="max(id)"
    )

    assert collect_sorted_rows(result_df) == [
        (row_id, 0, 1000, 999) for row_id in range(1000)
    ]
