"""Detect distribution drift between consecutive daily batches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.numbers import total
from lotline.operators.joins import lookup_join
from lotline.scratch import materialize


def compute_distribution_drift(
    df: DataFrame, date_col: str, bins: Mapping[str, Column], threshold: float = 0.2
) -> DataFrame:
    """Compute the population stability index (PSI) per binned column and date, against the previous available date.

    ``bins`` maps column names to binning expressions; null is its own bin. Add-one smoothing is applied on both dates
    to every bin seen on either, so an empty bin cannot make the PSI infinite. A PSI above ``threshold`` flags drift.
    """
    bin_structs = [
        F.struct(F.lit(name).alias("column_name"), expr.cast("string").alias("bin"))
        for name, expr in bins.items()
    ]
    counts_df = materialize(
        df.select(date_col, F.inline(F.array(*bin_structs)))
        .groupBy(date_col, "column_name", "bin")
        .count()
    )

    # There is only one row per date, so an unpartitioned window is safe.
    date_window = Window.orderBy(date_col)
    dates_df = counts_df.select(date_col).distinct()
    dates_df = dates_df.withColumns(
        {
            "_earlier": F.lag(date_col).over(date_window),
            "_later": F.lead(date_col).over(date_window),
        }
    )
    # Each count is used in two comparisons: as the current value, and as the baseline for the next date.
    comparison_sides = F.array(
        F.struct(
            F.col(date_col),
            F.col("_earlier").alias("previous_date"),
            F.lit(True).alias("is_current"),
        ),
        F.struct(
            F.col("_later").alias(date_col),
            F.col(date_col).alias("previous_date"),
            F.lit(False).alias("is_current"),
        ),
    )
    comparison_keys = [date_col, "column_name", "previous_date"]
    is_current = F.col("is_current")
    paired_counts_df = (
        lookup_join(counts_df, dates_df, date_col)
        .select("column_name", "bin", "count", F.inline(comparison_sides))
        .dropna(subset=[date_col, "previous_date"])
        .groupBy(*comparison_keys, "bin")
        .agg(
            (total("count", is_current) + 1).alias("now"),
            (total("count", ~is_current) + 1).alias("before"),
        )
    )
    # Each date's proportions sum to 1, so the daily totals cancel out of the log term.
    log_ratio = F.log(F.col("now") / F.col("before"))
    current_term, previous_term = (
        F.sum(F.col(side) * log_ratio) / F.sum(side) for side in ("now", "before")
    )
    return (
        paired_counts_df.groupBy(*comparison_keys)
        .agg(
            F.count("*").cast("int").alias("bin_count"),
            F.greatest(current_term - previous_term, F.lit(0.0)).alias(
                "stability_index"
            ),
        )
        .withColumn("drifted", F.col("stability_index") > threshold)
    )
