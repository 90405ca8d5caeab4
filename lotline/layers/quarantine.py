"""Quarantine invalid raw rows and record every validation rule that each one fails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.dates import real_day
from lotline.functions.text import starts_with_zipcode
from lotline.operators.joins import lookup_join
from lotline.session import configured
from lotline.sinks.files import write_files


def add_quarantine_reasons(raw_df: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with a comma-separated list of failed rules, or null for a valid row.

    The rules check the id, price, change date and zip code. A row is also flagged as ``price_conflict`` if its listing
    has a different valid price on the same day.
    """
    rules = {
        "bad_id": F.col("listing_id") > 0,
        "bad_price": F.col("price") > 0,
        "bad_change_date": real_day("change_date").isNotNull(),
        "bad_zipcode": starts_with_zipcode("zipcode"),
    }
    conflicts_df = (
        raw_df.filter(rules["bad_id"] & rules["bad_price"] & rules["bad_change_date"])
        .groupBy("listing_id", "change_date")
        .agg((F.min("price") < F.max("price")).alias("_conflict"))
        .filter("_conflict")
    )
    conflict = F.when(rules["bad_price"] & F.col("_conflict"), "price_conflict")
    reasons = F.concat_ws(
        ",",
        *(F.when(passes, None).otherwise(reason) for reason, passes in rules.items()),
        conflict
    )
    flagged_df = lookup_join(
        raw_df, conflicts_df, ["listing_id", "change_date"], "left"
    ).withColumn("reasons", reasons)
    return flagged_df.withColumn("reasons", F.nullif("reasons", F.lit(""))).drop(
        "_conflict"
    )


def write_listings_by_status(
    raw_df: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write a folder with the parts ``status=valid`` and ``status=quarantined``, and return it as a table.

    One write fills both, so the rows are read and matched once and neither half can exist without the other.
    """
    status = F.when(F.col("reasons").isNull(), "valid").otherwise("quarantined")
    flagged_df = add_quarantine_reasons(raw_df).withColumn("status", status)
    # Concurrent writers let each task keep both files open, which avoids sorting by status.
    with configured(
        raw_df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        write_files(
            flagged_df,
            path,
            mode=mode,
            partition_by=["status"],
            options={"partitionOverwriteMode": "static"},
        )
    return raw_df.sparkSession.read.schema(flagged_df.schema).parquet(path)
