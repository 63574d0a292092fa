"""Data quality report for the whole corpus."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridframe.operators import files, paths, validation
from gridframe.sources.tables import read_table


def corpus_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count and share of files, mazes and paths by validation status."""

    def load_table(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    statuses_by_kind = {
        "file": files.validate_files(load_table("maze_files")),
        "maze": validation.get_maze_statuses(
            validation.validate_cells(load_table("maze_cells")), load_table("mazes")
        ),
        "path": paths.compute_path_statuses(
            load_table("waypoints"), load_table("solutions")
        ),
    }
    status_dfs = (
        df.selectExpr(f"'{kind}' AS kind", "status")
        for kind, df in statuses_by_kind.items()
    )
    counts_df = (
        reduce(DataFrame.unionByName, status_dfs).groupBy("kind", "status").count()
    )
    share_expr = "count / sum(count) OVER (PARTITION BY kind)"
    return counts_df.selectExpr(
        "kind", "status", "count AS n", f"{share_expr} AS share"
    )
