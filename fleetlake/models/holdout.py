"""Helpers for time-based train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit

from fleetlake.functions.times import epoch_day


def get_last_day_start(df: DataFrame, time_column: str) -> Column:
    """Return the start of the last day in ``time_column``, as a constant for predicate pushdown."""
    last_day = df.agg(epoch_day(F.max(time_column))).first()[0]
    return date_from_unix_date(lit(last_day)).cast("timestamp_ntz")
