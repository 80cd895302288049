"""Predict the duration of a delay at the time it starts.

Recovery is only observed when a vehicle reports, so the reporting interval is the strongest
feature, followed by hour of day. The model predicts the median, which minimizes absolute error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    hour,
    least,
    lit,
    log2,
    median,
    try_divide,
)

from fleetlake.analytics.delays import extract_delay_episodes, build_state_runs
from fleetlake.functions.times import seconds_between
from fleetlake.models.backoff import BackoffModel
from fleetlake.models.holdout import get_last_day_start
from fleetlake.workspace import materialize

FEATURES = ("interval_band", "hour_of_day")
PRIOR_DURATION_SECONDS = 3600.0
MAX_INTERVAL_SECONDS = 2 * 3600


def get_completed_delays(positions: DataFrame) -> DataFrame:
    """Return completed delay episodes with their ``FEATURES``, all known at episode start."""
    runs_df = materialize(build_state_runs(positions), "runs")
    last_gap = seconds_between(col("ended_at"), col("next_started_at"))
    mean_gap = try_divide(
        seconds_between(col("started_at"), col("ended_at")), col("observations") - 1
    )
    # Either gap may span a break in service, so use the shorter one as the reporting interval.
    interval = least(last_gap, mean_gap, lit(MAX_INTERVAL_SECONDS))
    interval_bands_df = runs_df.filter(~col("is_delayed")).select(
        "vehicle_id",
        col("next_started_at").alias("started_at"),
        floor(log2(interval / 45)).alias("interval_band"),
    )
    return (
        extract_delay_episodes(runs_df)
        .dropna(subset="recovered_at")
        .join(interval_bands_df, ["vehicle_id", "started_at"], "left")
        .withColumn("hour_of_day", hour("started_at"))
    )


def fit(train_df: DataFrame) -> BackoffModel:
    """Fit on ``get_completed_delays`` output. The median keeps one counter per distinct minute."""
    minutes = greatest(ceil(col("duration_seconds") / 60), lit(1))
    return BackoffModel.fit(
        train_df,
        FEATURES,
        estimate=median(minutes) * 60,
        support=count("*"),
        prior_support=10,
    )


def score(model: BackoffModel, delays_df: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to a DataFrame containing the ``FEATURES`` columns."""
    return model.predict(delays_df, "predicted_seconds", PRIOR_DURATION_SECONDS)


def backtest(positions: DataFrame) -> DataFrame:
    """Score the last day's delays with a model trained on delays that ended before that day."""
    delays_df = get_completed_delays(positions)
    test_start = get_last_day_start(delays_df, "started_at")
    model = fit(delays_df.filter(col("recovered_at") < test_start))
    return score(model, delays_df.filter(col("started_at") >= test_start)).select(
        "vehicle_id", "started_at", "duration_seconds", "predicted_seconds"
    )
