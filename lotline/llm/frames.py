"""DataFrame utilities shared by the operators."""

import sys
from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import as_column


def stash_columns(table: DataFrame, /, **inputs: Column) -> DataFrame:
    """Add the ``inputs`` columns and rename the original columns by position to avoid name collisions."""
    positional_names = [f"_{position}" for position in range(len(table.columns))]
    return table.select("*", *inputs.values()).toDF(*positional_names, *inputs)


def restore_columns(
    work_df: DataFrame, table: DataFrame, /, *names: str, **values: Column | str
) -> DataFrame:
    """Undo :func:`stash_columns`. Each result replaces the ``table`` column of the same name or is appended."""
    result_columns = {
        name.lower(): as_column(value).alias(name)
        for name, value in [*zip(names, names), *values.items()]
    }
    restored_columns = [
        result_columns.pop(name.lower(), F.col(f"_{position}").alias(name))
        for position, name in enumerate(table.columns)
    ]
    return work_df.select(*restored_columns, *result_columns.values())


def with_columns_evaluated_once(df: DataFrame, /, **values: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst may inline an ordinary column's expression into a filter, or into a lambda where it is re-evaluated for
    every array element. A generator acts as an optimization barrier.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in values.items())))
        ),
    )


def numeric_array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from non-empty ``values``, sent to the JVM in one call instead of one per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
