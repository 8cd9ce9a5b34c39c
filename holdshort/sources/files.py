"""File utilities for any Hadoop file system that Spark is configured to use."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or []
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
