"""Size limits read from the session configuration. They do not affect query results."""

from pyspark.sql import SparkSession

TASK_ROWS = "spark.lotline.taskRows"
BROADCAST_BYTES = "spark.lotline.broadcastBytes"
STREAM_PARTITIONS = "spark.lotline.streamPartitions"
CSV_FIELDS = "spark.lotline.csvFields"


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group for a single task; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in measured, uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def max_csv_fields(spark: SparkSession) -> int:
    """Return the maximum fields per CSV record. The parser allocates eight bytes each; wider records fail the read."""
    return int(spark.conf.get(CSV_FIELDS, str(2**18)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is also the maximum useful number of splits for a hot key."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def stream_partitions(spark: SparkSession) -> int:
    """Return the shuffle and state partition count for streaming queries.

    Defaults to one per core, because each partition commits files in every micro-batch.
    """
    return int(
        spark.conf.get(STREAM_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    )
