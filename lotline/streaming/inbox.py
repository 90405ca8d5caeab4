"""Run streaming jobs on an inbox directory of updates and replay stored logs through it."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotline import settings
from lotline.functions.numbers import is_within_bounds
from lotline.session import configured
from lotline.tables import SCHEMAS

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, inbox_path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet update files that arrive in a directory as a stream."""
    reader = spark.readStream.schema(SCHEMAS["listing_updates"])
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(inbox_path)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str, **trigger
) -> StreamingQuery:
    """Start or resume a streaming query with a trigger such as ``processingTime="1 minute"``.

    State is stored off-heap in RocksDB unless the session configures another provider. Spark fixes the provider and
    the partition count for the lifetime of the checkpoint.
    """
    state_conf = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_SETTINGS.items()
    }
    with configured(
        spark,
        {
            **state_conf,
            "spark.sql.shuffle.partitions": str(settings.stream_partitions(spark)),
        },
    ):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def catch_up(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    start(spark, writer, checkpoint_path, availableNow=True).awaitTermination()


def replay(
    updates: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    work_dir: str,
    portions: int = 3,
) -> None:
    """Replay a stored log through a streaming job, for example to bootstrap its state before it goes live.

    The log is written to ``<work_dir>/inbox`` in ``portions`` chunks of ascending ``update_id``. For each chunk, the
    job starts from ``<work_dir>/checkpoint``, processes the chunk as one micro-batch, and stops.
    """
    spark = updates.sparkSession
    percentiles = F.lit([i / portions for i in range(1, portions + 1)])
    upper_bounds = (
        updates.agg(
            F.percentile_approx("update_id", percentiles, 100 * portions)
        ).first()[0]
        or []
    )
    for lower, upper in pairwise([None, *upper_bounds[:-1], None]):
        chunk_df = updates.filter(
            is_within_bounds("update_id", lower, upper, strict_min=True)
        )
        chunk_df.write.parquet(f"{work_dir}/inbox", mode="append")
        catch_up(
            spark, job(read_inbox(spark, f"{work_dir}/inbox")), f"{work_dir}/checkpoint"
        )
