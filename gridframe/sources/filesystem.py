"""Path utilities backed by the same Hadoop file systems that Spark uses for I/O."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`. PySpark has no public API for these."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves identically on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the subfolders with a `_SUCCESS` marker from a completed Spark write."""
    filesystem, pattern = resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(pattern) or []
    ]
