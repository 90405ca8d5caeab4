"""Streaming jobs. Each takes the update stream and returns a writer; the caller sets the checkpoint and trigger.

All jobs provide exactly-once semantics across restarts, using Spark's file sink or a versioned table. None sets
a watermark, because late updates must never be dropped.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotline.functions.dates import real_day, to_utc_date
from lotline.layers.silver import (
    VERSION_KEY,
    clean_label,
    clean_listings,
    add_version_key,
)
from lotline.operators.joins import lookup_join, filter_by_keys
from lotline.operators.ordered import Running, with_running_aggregates
from lotline.quality.suite import Check, build_pass_condition
from lotline.scratch import materialize_with_stats, temporary_steps
from lotline.sinks.files import DAY_COLUMN
from lotline.sinks.ranges import RangeTable
from lotline.sinks.versioned import Batch, VersionedTable
from lotline.warehouse.labels import item_type_ids
from lotline.warehouse.prices import extract_dated_prices


def _parquet_stream_writer(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", path)


def _for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch`` to pass the query id along with the batch id and clean up intermediate tables."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(batch_df.sparkSession):
            process_batch(
                batch_df,
                Batch(
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    batch_id,
                ),
            )

    return stream.writeStream.foreachBatch(run_batch)


def ingest_silver(updates: DataFrame, path: str) -> DataStreamWriter:
    """Apply the silver cleaning rules to updates and append them, partitioned by arrival date."""
    cleaned_df = clean_listings(updates).withColumn(
        DAY_COLUMN, to_utc_date("received_at")
    )
    return _parquet_stream_writer(cleaned_df, path).partitionBy(DAY_COLUMN)


def drop_resent_versions(updates: DataFrame, path: str) -> DataStreamWriter:
    """Deduplicate listing versions, appending each one in the batch where it first appears.

    The state retains every key ever seen. Each task first deduplicates within its Arrow record batches, which is
    stateless and prevents a hot key from overloading a single task after the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[VERSION_KEY]), batch[VERSION_KEY])
            )

    keyed_df = add_version_key(updates)
    return _parquet_stream_writer(
        keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema).dropDuplicates(
            [VERSION_KEY]
        ),
        path,
    )


def current_listings_table(spark: SparkSession, path: str) -> RangeTable:
    """Return the :func:`track_current_listings` output table: each listing's ``current`` version and update count."""
    return RangeTable(spark, path, "listing_id")


def track_current_listings(updates: DataFrame, path: str) -> DataStreamWriter:
    """Upsert the latest version of each listing, ordered by change date and then arrival time.

    Each batch rewrites only the affected listing id ranges, and reading the table is a plain scan.
    """

    def merge_versions(df: DataFrame) -> DataFrame:
        update_count = F.sum("update_count").alias("update_count")
        return df.groupBy("listing_id").agg(
            F.max("current").alias("current"), update_count
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        current_listings_table(batch_df.sparkSession, path).merge(
            batch_df, merge_versions, batch
        )

    # Structs compare field by field with nulls first, so the maximum is the current version.
    change_date = real_day("change_date").alias("change_date")
    version = F.struct(
        change_date, "received_at", "update_id", "price", "city", "zipcode"
    )
    versions = updates.filter(F.col("listing_id") > 0)
    versions = versions.select(
        "listing_id", version.alias("current"), F.lit(1).alias("update_count")
    )
    return _for_each_batch(versions, process_batch)


def count_failures_per_window(
    updates: DataFrame,
    checks: Sequence[Check],
    path: str,
    window_duration: str = "1 hour",
) -> DataStreamWriter:
    """Maintain a versioned table of failure counts for each row-level check, per arrival-time window.

    The state and the table grow with the number of windows, not the number of updates.
    """
    failure_counts = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.count_if(~build_pass_condition(updates, check)).alias("unexpected_count"),
        )
        for check in checks
    ]
    results = (
        updates.groupBy(F.window("received_at", window_duration))
        .agg(
            F.count("*").alias("element_count"),
            F.array(*failure_counts).alias("failures"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "element_count",
            F.inline("failures"),
        )
        .select("window_start", "check_name", "element_count", "unexpected_count")
        .withColumn("success", F.col("unexpected_count") == 0)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rewrite a replayed batch instead of skipping it: the state is updated only when the batch is computed.
        VersionedTable(batch_df.sparkSession, path).replace(batch_df)

    return results.writeStream.outputMode("complete").foreachBatch(write_batch)


def alert_on_price_drops(
    updates: DataFrame, path: str, min_drop_percent: int = 5
) -> DataStreamWriter:
    """Append price drops of at least ``min_drop_percent`` to the versioned table ``<path>/alerts``.

    Batches must arrive in log order. An update dated before an earlier one is ignored, so a listing's last known
    price is the one with the highest (date, update id) so far. This is a running maximum, which unlike a per-key
    state function can be parallelized when one listing skews a batch. Last known prices are persisted in
    ``<path>/known_prices``, where each batch reads and rewrites only the id ranges of its own listings.
    """

    def get_latest_quotes(quotes: DataFrame) -> DataFrame:
        return quotes.groupBy("listing_id").agg(F.max("quote").alias("quote"))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        state_table = RangeTable(
            batch_df.sparkSession, f"{path}/known_prices", "listing_id"
        )
        # The state table is committed last, so a retry of an incomplete batch still sees the previous prices.
        if state_table.has(batch):
            return
        quotes = batch_df.withColumn("position", F.col("quote.update_id"))
        if state_table.exists():
            previous_quotes = lookup_join(
                state_table.read(batch_df),
                batch_df.select("listing_id").distinct(),
                "listing_id",
                "left_semi",
            )
            quotes = quotes.unionByName(previous_quotes, allowMissingColumns=True)
        is_price_drop = 100 * F.col("quote.price") <= (100 - min_drop_percent) * F.col(
            "last.price"
        )
        alerts = (
            with_running_aggregates(
                quotes, ["listing_id"], ["position"], last=Running(F.max, "quote")
            )
            .filter((F.col("quote.day") >= F.col("last.day")) & is_price_drop)
            .select(
                "quote.update_id",
                "listing_id",
                F.col("quote.day").alias("change_date"),
                F.col("last.price").alias("old_price"),
                F.col("quote.price").alias("new_price"),
            )
        )
        VersionedTable(batch_df.sparkSession, f"{path}/alerts").append(alerts, batch)
        state_table.merge(batch_df, get_latest_quotes, batch)

    prices = extract_dated_prices(updates, "update_id").filter(F.col("price") > 0)
    quote_stream = prices.select(
        "listing_id", F.struct("day", "update_id", "price").alias("quote")
    )
    return _for_each_batch(quote_stream, process_batch)


def enrich_from_warehouse(
    updates: DataFrame,
    properties: DataFrame | RangeTable,
    item_types: DataFrame,
    path: str,
) -> DataStreamWriter:
    """Append each update enriched with its property's stored price and its item type id, where available.

    The property table is neither copied nor shuffled. Each batch reads only the id ranges it needs, using partition
    pruning for a range table and row group statistics otherwise.
    """
    type_ids = materialize_with_stats(item_type_ids(item_types))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        property_ids = batch_df.select(F.col("listing_id").alias("id_property"))
        stored_df = (
            properties.read(around=property_ids)
            if isinstance(properties, RangeTable)
            else properties
        )
        matched_df = filter_by_keys(stored_df, property_ids, "id_property")
        stored_prices = matched_df.select("id_property", F.struct("price")).toDF(
            "listing_id", "stored"
        )
        joined_df = lookup_join(batch_df, stored_prices, "listing_id", "left")
        enriched_df = lookup_join(joined_df, type_ids, "item_type", "left").select(
            "update_id",
            "listing_id",
            F.col("stored").isNotNull().alias("is_known"),
            F.col("stored.price").alias("stored_price"),
            (F.col("price") - F.col("stored.price")).alias("price_change"),
            "item_type",
            "id_item_type",
        )
        VersionedTable(batch_df.sparkSession, path).append(enriched_df, batch)

    valid_df = updates.filter(F.col("listing_id") > 0)
    cleaned_df = valid_df.select(
        "update_id", "listing_id", "price", clean_label("item_type").alias("item_type")
    )
    return _for_each_batch(cleaned_df, process_batch)
