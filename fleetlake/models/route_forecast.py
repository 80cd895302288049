"""Forecast each route's hourly share of delayed reports one day ahead.

The forecast is the network-wide baseline share for the hour of day, multiplied by a route factor:
the route's ratio of actual to expected delays, estimated overall and for that hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    hour,
    least,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from fleetlake.analytics.punctuality import count_hourly_reports
from fleetlake.functions.times import hours
from fleetlake.models.backoff import BackoffModel
from fleetlake.models.holdout import get_last_day_start
from fleetlake.workspace import materialize


def forecast(history_df: DataFrame, day_start: Column) -> DataFrame:
    """Return each route's hourly ``forecast_share`` for the 24 hours from ``day_start``.

    ``history_df`` is the output of ``count_hourly_reports``.
    """
    train_df = history_df.withColumn("hour_of_day", hour("event_hour"))
    delayed_count = F.sum("delayed_reports")
    report_count = F.sum("reports")
    network_model = BackoffModel.fit(
        train_df,
        ["hour_of_day"],
        delayed_count / report_count,
        report_count,
        prior_support=30,
    )

    expected_delays = F.sum(col("usual_share") * col("reports"))
    route_model = BackoffModel.fit(
        network_model.predict(train_df, "usual_share", default=0.0),
        ["route", "hour_of_day"],
        estimate=try_divide(delayed_count, expected_delays),
        support=expected_delays,
        prior_support=100,
    )

    hour_of_day = explode(sequence(lit(0), lit(23))).alias("hour_of_day")
    route_hours_df = history_df.select("route").distinct().select("route", hour_of_day)
    scored_df = route_model.predict(
        network_model.predict(route_hours_df, "usual_share", 0.0), "factor", default=1.0
    )
    return scored_df.select(
        "route",
        (day_start + hours(col("hour_of_day"))).alias("event_hour"),
        least(col("usual_share") * col("factor"), lit(1.0)).alias("forecast_share"),
    )


def backtest(positions: DataFrame) -> DataFrame:
    """Forecast the last day from earlier days and join the result with the actuals."""
    hourly_df = materialize(count_hourly_reports(positions), "hourly")
    test_start = get_last_day_start(hourly_df, "event_hour")
    return (
        forecast(hourly_df.filter(col("event_hour") < test_start), test_start)
        .join(hourly_df, ["route", "event_hour"], "left")
        .select(
            "route",
            "event_hour",
            zeroifnull("reports").alias("reports"),
            (col("delayed_reports") / col("reports")).alias("actual_share"),
            "forecast_share",
        )
    )
