"""Exploding integer ranges into rows."""

from pyspark.sql import DataFrame

_CHUNK_SIZE = 4096


def explode_range(df: DataFrame, start: str, end: str, name: str) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive, in order, as `name`.

    The range is exploded in chunks to avoid building a single array with billions of elements.
    """
    return (
        df.selectExpr("*", f"{end} AS _last")
        .selectExpr("*", f"explode(sequence({start}, _last, {_CHUNK_SIZE}L)) AS _run")
        .selectExpr(
            "*",
            f"explode(sequence(_run, least(_run + {_CHUNK_SIZE - 1}, _last))) AS {name}",
        )
        .drop("_last", "_run")
    )
