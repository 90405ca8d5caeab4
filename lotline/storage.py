"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``Path`` and ``FileSystem`` JVM objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    jvm_path, fs = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names from a single directory listing, or an empty list if the directory is missing."""
    jvm_path, fs = hadoop_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))
        if fs.exists(jvm_path)
        else []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    jvm_path, fs = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)
