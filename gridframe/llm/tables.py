"""Text table schemas and reader. Each table is a file or folder: `<tables_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from gridframe.runtime import get_table_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Spark's approximate minimum input split size. This much text takes seconds to process.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_REPARTITION_BYTES = 2**19


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a text table with its declared schema, repartitioning if too small to use all cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
    n_bytes = get_table_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * _MIN_REPARTITION_BYTES <= n_bytes < n_cores * _MIN_SPLIT_BYTES:
        return df.repartition(min(n_cores, n_bytes // _MIN_REPARTITION_BYTES))
    return df
