"""Declarative data-quality checks.

Each check type has a function that returns the violations, for debugging failures, and a class
that declares the check for ``run_checks``, which counts the violations for a list of checks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from fleetlake.operators.joins import anti_join


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows in which ``column`` is null."""
    return df.filter(col(column).isNull())


def find_unaccepted_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Return each non-null value not in ``accepted`` as ``bad_value``, with its ``row_count``."""
    return (
        df.filter(_is_unaccepted(column, accepted))
        .groupBy(col(column).alias("bad_value"))
        .agg(count("*").alias("row_count"))
    )


def find_orphan_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key is missing from the parent column."""
    return anti_join(
        child.filter(col(column).isNotNull()), column, parent, parent_column
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each duplicated non-null key with its ``row_count`` and distinct ``variants`` count.

    ``extra_aggs`` are additional aggregates, computed over the key's distinct rows.
    """
    return (
        df.dropna(subset=list(keys))
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("variants"),
            *extra_aggs,
        )
        .filter(col("row_count") > 1)
    )


@dataclass(frozen=True)
class NotNull:
    """Check that a column has no nulls. Each null row counts as one failure."""

    check_type: ClassVar[str] = "not_null"
    model: str
    column: str

    def failures(self) -> Column:
        """Return an aggregate expression that counts the failures in the model."""
        return count_if(col(self.column).isNull())


@dataclass(frozen=True)
class AcceptedValues:
    """Check that non-null values are in ``accepted``. Each distinct bad value is one failure."""

    check_type: ClassVar[str] = "accepted_values"
    model: str
    column: str
    accepted: tuple

    def failures(self) -> Column:
        """Return an aggregate expression that counts the failures in the model."""
        is_unaccepted = _is_unaccepted(self.column, self.accepted)
        return count_distinct(when(is_unaccepted, col(self.column)))


@dataclass(frozen=True)
class Relationship:
    """Check referential integrity. Each row whose non-null key has no parent is one failure."""

    check_type: ClassVar[str] = "relationships"
    model: str
    column: str
    parent: str
    parent_column: str


Check = NotNull | AcceptedValues | Relationship


class ChecksFailed(Exception):
    """Raised when at least one check in a report has failed."""


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return a report with one row per check.

    The columns are ``model``, ``column_name``, ``check_type``, ``failures`` and ``passed``.
    All single-model checks on the same model share one scan.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    reports = []
    results_by_model = defaultdict(list)
    for check in checks:
        if isinstance(check, Relationship):
            reports.append(_count_orphans(models, check))
        else:
            results_by_model[check.model].append(
                _build_check_result(check, check.failures())
            )
    reports += [
        models[model].agg(array(*results).alias("outcomes"))
        for model, results in results_by_model.items()
    ]
    report = reduce(DataFrame.unionByName, reports).select(inline("outcomes"))
    return report.withColumn("passed", col("failures") == 0)


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``ChecksFailed`` listing the failed checks in a ``run_checks`` report, if any."""
    failed_checks = sorted(
        f"{row.check_type} on {row.model}.{row.column_name} ({row.failures})"
        for row in report.filter(~col("passed")).collect()
    )
    if failed_checks:
        raise ChecksFailed("failed checks: " + ", ".join(failed_checks))


def _count_orphans(models: Mapping[str, DataFrame], check: Relationship) -> DataFrame:
    key_counts = (
        models[check.model].groupBy(check.column).agg(count("*").alias("_rows"))
    )
    orphans = find_orphan_rows(
        key_counts, check.column, models[check.parent], check.parent_column
    )
    return orphans.agg(
        array(_build_check_result(check, zeroifnull(F.sum("_rows")))).alias("outcomes")
    )


def _build_check_result(check: Check, failure_count: Column) -> Column:
    return struct(
        lit(check.model).alias("model"),
        lit(check.column).alias("column_name"),
        lit(check.check_type).alias("check_type"),
        failure_count.alias("failures"),
    )


def _is_unaccepted(column: str, accepted: Sequence) -> Column:
    non_null_accepted = [value for value in accepted if value is not None]
    return col(column).isNotNull() & ~col(column).isin(non_null_accepted)
