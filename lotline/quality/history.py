"""Reports on logged data quality events.

A series is identified by dataset, rule and column. Events logged more than once are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.dates import utc_week_start
from lotline.functions.numbers import percent
from lotline.operators.ordered import Running, with_neighbours, with_running_aggregates

SERIES = ["dataset", "expectation_type", "column_name"]
_ORDER = ["event_ts", "run_id"]


def deduplicate_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct events, selecting the series key, timestamp, run id and the given columns."""
    return events_df.select(*SERIES, *_ORDER, *columns).distinct()


def build_weekly_summary(events_df: DataFrame) -> DataFrame:
    """Return event and failure counts, row-weighted failure rate and top failing value per UTC week and series."""
    has_counts = (
        F.col("unexpected_count").isNotNull() & F.col("element_count").isNotNull()
    )
    metrics = {
        "event_count": F.lit(1),
        "failed_count": F.col("success").eqNullSafe(False).cast("int"),
        "unmeasured_count": F.col("success").isNull().cast("int"),
        "unexpected_total": F.when(has_counts, F.col("unexpected_count")),
        "element_total": F.when(has_counts, F.col("element_count")),
    }
    # Events explode to one row per failing value. Summing event-level metrics on the first row only avoids a join.
    is_first_row = F.zeroifnull("position") == 0
    per_value_df = (
        deduplicate_events(
            events_df,
            "success",
            "unexpected_count",
            "element_count",
            "partial_unexpected_counts",
        )
        .select(
            "*",
            F.posexplode_outer("partial_unexpected_counts").alias("position", "entry"),
        )
        .groupBy(
            utc_week_start("event_ts").alias("week_start"),
            *SERIES,
            F.col("entry.value").alias("value"),
        )
        .agg(
            F.sum("entry.count").alias("value_rows"),
            *(
                F.sum(F.when(is_first_row, metric)).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )
    has_failing_value = F.col("value").isNotNull() & F.col("value_rows").isNotNull()
    return per_value_df.groupBy("week_start", *SERIES).agg(
        *(F.sum(name).alias(name) for name in metrics),
        percent(F.sum("unexpected_total"), F.sum("element_total")).alias(
            "weighted_percent"
        ),
        F.min(F.when(has_failing_value, F.struct(-F.col("value_rows"), "value")))[
            "value"
        ].alias("top_value"),
    )


def find_failure_streaks(events_df: DataFrame) -> DataFrame:
    """Return one incident per streak of consecutive failures in a series. Aborted checks are ignored."""
    success = F.col("success")
    results_df = deduplicate_events(
        events_df.filter(success.isNotNull()), "success", "unexpected_count"
    )
    # Gaps and islands: a streak's failures and the success that ends it share the same count of prior successes.
    df = with_running_aggregates(
        results_df, SERIES, _ORDER, successes=Running(F.sum, success.cast("long"))
    )
    first_failure = F.min(F.when(~success, F.struct(*_ORDER)))
    return (
        df.groupBy(*SERIES, F.zeroifnull("successes").alias("streak"))
        .agg(
            first_failure["run_id"].alias("first_run_id"),
            first_failure["event_ts"].alias("started_at"),
            F.count_if(~success).alias("failed_runs"),
            F.max(F.when(~success, F.col("unexpected_count"))).alias("peak_count"),
            F.max(F.when(success, F.col("event_ts"))).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .drop("streak")
    )


def detect_rate_spikes(
    events_df: DataFrame,
    lookback: int = 7,
    min_history: int = 3,
    factor: float = 2.0,
    margin: float = 1.0,
) -> DataFrame:
    """Return events whose failure rate exceeds ``factor`` times the rolling median of prior events, plus ``margin``."""
    rate = F.col("unexpected_percent")
    rates_df = deduplicate_events(
        events_df.filter(F.abs(rate) < float("inf")), "unexpected_percent"
    )
    recent_df = with_neighbours(
        rates_df, SERIES, _ORDER, "unexpected_percent", -lookback, -1, "recent"
    )
    midpoint = (F.size("recent") - 1) / 2
    median_low, median_high = (
        F.get("recent", index.cast("int"))
        for index in (F.floor(midpoint), F.ceil(midpoint))
    )
    return (
        recent_df.filter(F.size("recent") >= min_history)
        .withColumn("recent", F.sort_array("recent"))
        .select(
            "run_id",
            *SERIES,
            "event_ts",
            rate,
            ((median_low + median_high) / 2).alias("baseline_percent"),
        )
        .filter(rate > factor * F.col("baseline_percent") + margin)
    )
