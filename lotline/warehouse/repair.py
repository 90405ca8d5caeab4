"""Repair a star schema loaded without constraint enforcement so that it satisfies every constraint.

Each row is tagged with an ``action`` (null for valid rows) and, where applicable, a ``new_id`` or a ``reason``.
Parent tables are processed first because their repairs cascade to their child tables.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline import settings
from lotline.operators.cleaning import stack_tables, union_all
from lotline.operators.dimensions import next_id
from lotline.operators.joins import lookup_join
from lotline.operators.numbering import number_rows
from lotline.quality.constraints import key_violations, orphans
from lotline.quality.events import QualityError
from lotline.scratch import materialize
from lotline.sinks.files import write_files
from lotline.warehouse.schema import STAR_CONSTRAINTS, STAR_TYPES

QUARANTINED = "quarantined"
_EXCLUDED_ACTIONS = (QUARANTINED, "merged", "copy")


def repair_star(
    star: Mapping[str, DataFrame], output_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the five repaired tables under ``output_dir`` and unrepairable rows under ``<output_dir>/quarantine``.

    Subtypes with the same parent and label are ``merged`` into the one with the smallest id, and their properties are
    ``repointed`` to it. Exact duplicate history rows are dropped as a ``copy``; when distinct rows share an id, all but
    the first are ``renumbered``. Rows that violate a not-null or foreign key constraint are ``quarantined``.

    Returns the ``table_name``, ``row_id``, ``action`` and ``new_id`` of every affected row. Raises
    :class:`QualityError` if the written tables still violate a constraint, e.g. because of duplicate property ids.
    """
    repair_plans = {"item_sub_type": _plan_subtype_repairs(star)}
    repair_plans["property"] = _plan_property_repairs(
        star, repair_plans["item_sub_type"]
    )
    repair_plans["historique_price"] = _plan_history_repairs(
        star["historique_price"], _filter_retained_rows(repair_plans["property"])
    )
    remapped_id_columns = {
        "property": "id_item_sub_type",
        "historique_price": "id_historique_price",
    }

    written_tables = {}
    for name in STAR_TYPES:
        df = original_df = star[name]
        if name in repair_plans:
            quarantined_df = (
                repair_plans[name]
                .filter(F.col("action") == QUARANTINED)
                .select(*original_df.columns, "reason")
            )
            write_files(quarantined_df, f"{output_dir}/quarantine/{name}", mode=mode)
            df = _filter_retained_rows(repair_plans[name])
        if name in remapped_id_columns:
            df = df.withColumn(
                remapped_id_columns[name],
                F.coalesce("new_id", remapped_id_columns[name]),
            )
        write_files(df.select(*original_df.columns), f"{output_dir}/{name}", mode=mode)
        written_tables[name] = df.sparkSession.read.schema(original_df.schema).parquet(
            f"{output_dir}/{name}"
        )

    violations_df = (
        key_violations(written_tables, STAR_CONSTRAINTS)
        .filter(F.col("violating_rows") > 0)
        .select("table_name")
    )
    if (
        invalid_tables := violations_df.union(
            orphans(written_tables, STAR_CONSTRAINTS).select("child_table")
        )
        .distinct()
        .collect()
    ):
        raise QualityError(
            f"Constraints are still broken in {sorted(name for (name,) in invalid_tables)}"
        )
    actions = {
        name: df.select(
            F.col(STAR_CONSTRAINTS[name].primary_key).alias("row_id"),
            "action",
            "new_id",
        )
        for name, df in repair_plans.items()
    }
    return stack_tables("table_name", **actions).dropna(subset=["action"])


def _filter_retained_rows(plan_df: DataFrame) -> DataFrame:
    return plan_df.filter(
        F.isnull("action") | ~F.col("action").isin(*_EXCLUDED_ACTIONS)
    )


def _resolve_action(action: Column) -> Column:
    return F.when(F.isnotnull("reason"), QUARANTINED).otherwise(action)


def _with_rejection_reason(
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    required_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Add a rejection ``reason`` column, null for valid rows. ``parents`` maps each foreign key to its parent table."""
    for key, parent_df in parents.items():
        df = lookup_join(
            df, parent_df.select(key, F.lit(True).alias(f"has_{key}")), key, "left"
        )
    null_reasons = [
        F.when(F.isnull(name), f"null {name}") for name in [*parents, *required_columns]
    ]
    unmatched_reasons = [
        F.when(F.isnull(f"has_{key}"), f"unmatched {key}") for key in parents
    ]
    return df.withColumn("reason", F.coalesce(*null_reasons, *unmatched_reasons)).drop(
        *(f"has_{key}" for key in parents)
    )


def _plan_subtype_repairs(star: Mapping[str, DataFrame]) -> DataFrame:
    natural_key = ["id_item_type", "libelle_item_sub_type"]
    subtype_id = F.col("id_item_sub_type")
    survivors_df = (
        star["item_sub_type"]
        .groupBy(*natural_key)
        .agg(F.min(subtype_id).alias("survivor"))
    )
    df = lookup_join(
        _with_rejection_reason(
            star["item_sub_type"], {"id_item_type": star["item_type"]}
        ),
        survivors_df,
        natural_key,
        "left",
    )
    action = _resolve_action(F.when(F.col("survivor") != subtype_id, "merged"))
    return materialize(
        df.withColumns(
            {"action": action, "new_id": F.when(action == "merged", F.col("survivor"))}
        )
    )


def _plan_property_repairs(
    star: Mapping[str, DataFrame], subtype_plan_df: DataFrame
) -> DataFrame:
    valid_subtypes_df = subtype_plan_df.filter(F.isnull("reason"))
    parents = {
        "id_transaction_type": star["transaction_type"],
        "id_item_type": star["item_type"],
    }
    df = _with_rejection_reason(
        star["property"], {**parents, "id_item_sub_type": valid_subtypes_df}
    )
    df = lookup_join(
        df,
        valid_subtypes_df.select("id_item_sub_type", "new_id"),
        "id_item_sub_type",
        "left",
    )
    action = _resolve_action(F.when(F.isnotnull("new_id"), "repointed"))
    return materialize(
        df.withColumns(
            {"action": action, "new_id": F.when(F.isnull("reason"), F.col("new_id"))}
        )
    )


def _plan_history_repairs(history_df: DataFrame, properties_df: DataFrame) -> DataFrame:
    key, *value_columns = history_df.columns
    distinct_df = materialize(
        history_df.groupBy(key, *value_columns).agg((F.count("*") - 1).alias("copies"))
    )
    df = materialize(
        _with_rejection_reason(
            distinct_df.drop("copies"),
            {"id_property": properties_df},
            tuple(history_df.columns),
        )
    )

    grouped_by_id = df.filter(F.isnull("reason")).groupBy(key)
    duplicate_ids_df = grouped_by_id.agg(
        F.min(F.struct(*value_columns)).alias("first"), F.count("*").alias("claims")
    ).filter("claims > 1")
    action = _resolve_action(
        F.when(F.struct(*value_columns) != F.col("first"), "renumbered")
    )
    plan_df = lookup_join(df, duplicate_ids_df, key, "left").select(
        *df.columns, action.alias("action")
    )
    needs_new_id = F.col("action").eqNullSafe("renumbered")
    renumbered_df = number_rows(
        plan_df.filter(needs_new_id),
        history_df.columns,
        "new_id",
        next_id(history_df, key),
    )
    duplicates_df = _replicate_rows(
        distinct_df.filter(F.col("copies") > 0), "copies"
    ).withColumn("action", F.lit("copy"))
    return union_all([plan_df.filter(~needs_new_id), renumbered_df, duplicates_df])


def _replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, splitting large counts across tasks to avoid skew."""
    chunk_size = settings.task_rows(df.sparkSession)
    chunks_df = df.withColumn(
        "_from",
        F.explode(F.sequence(F.lit(1), count_column, F.lit(chunk_size).cast("long"))),
    )
    copy_numbers = F.explode(
        F.sequence("_from", F.least(F.col("_from") + (chunk_size - 1), count_column))
    )
    return (
        chunks_df.repartition(*chunks_df.columns)
        .withColumn("_number", copy_numbers)
        .drop(count_column, "_from", "_number")
    )
