"""What a rule can ask to have measured.

A rule is a function ``rule(table, column=..., **parameters)``. It runs nothing itself but returns one of
these descriptions, so that all rules on a table can share the same few passes over it. The simplest rule
returns a boolean column, which stands for ``EachRow`` of that column.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class EachRow:
    """Every row passes (true), is unexpected (false) or is not considered (null).

    ``shown`` is the value to list for unexpected rows, if any.
    """

    passes: Column
    shown: Column | None = None


@dataclass(frozen=True)
class NoRepeats:
    """Every row whose ``value`` occurs more than once is unexpected. Null values are not considered."""

    value: Column


@dataclass(frozen=True)
class OverRows:
    """A figure and a verdict, both aggregates over the table's rows or constants, and further such figures."""

    observed: Column
    success: Column
    details: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class OverValues:
    """A figure and a verdict, both aggregates over the distinct non-null values of ``value``.

    They see the columns ``value``, as text, and ``rows``. Without values, ``if_empty`` is the verdict.
    """

    value: Column
    observed: Column
    success: Column
    if_empty: bool = True


@dataclass(frozen=True)
class OverQuantiles:
    """Exact quantiles of a number. ``judge`` gets one column per share; the first is the figure reported."""

    value: Column
    shares: Sequence[float]
    judge: Callable[..., Column]


@dataclass(frozen=True)
class OwnQuery:
    """For a rule that needs a pass of its own: one row with some of the columns of a check result."""

    result: DataFrame


Measure = EachRow | NoRepeats | OverRows | OverValues | OverQuantiles | OwnQuery
