"""Predict the probability that a vehicle is delayed at its next report.

Delays tend to persist, especially between closely spaced reports. They also peak at rush hour and
vary by route. A logistic regression combines these signals.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    hour,
    least,
    lit,
    log2,
    xxhash64,
)

from fleetlake.analytics.delays import observations
from fleetlake.functions.times import seconds_between
from fleetlake.models.holdout import get_last_day_start
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.sequences import with_previous
from fleetlake.workspace import materialize

FEATURES = ("last_state", "last_state_and_age", "hour_of_day", "route")
PRIOR_PROBABILITY = 0.5


def situations(positions: DataFrame) -> DataFrame:
    """Build ``FEATURES`` per observation, using only earlier delay states to avoid leakage."""
    # Multiple delayed reports at one timestamp indicate an id shared by several vehicles.
    delayed_count = least(count_if("is_delayed"), lit(3)).alias("strength")
    # Route is only a categorical feature, so hash it to avoid a sort-based aggregation on strings.
    observations_df = observations(
        positions, F.min(xxhash64("route")).alias("route"), delayed_count
    )
    lagged_df = with_previous(
        observations_df,
        ["vehicle_id"],
        "event_timestamp",
        ["event_timestamp", "strength"],
    )
    last_state = coalesce(col("previous.strength").cast("string"), lit("none"))
    age_seconds = seconds_between(
        col("previous.event_timestamp"), col("event_timestamp")
    )
    return lagged_df.select(
        "vehicle_id",
        "event_timestamp",
        "is_delayed",
        last_state.alias("last_state"),
        concat_ws("/", last_state, floor(log2(age_seconds / 50))).alias(
            "last_state_and_age"
        ),
        hour("event_timestamp").cast("string").alias("hour_of_day"),
        col("route").cast("string"),
    )


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit on ``situations`` output, or return None if it is empty.

    Rows with identical features and label are aggregated into one weighted row. The fit is
    unchanged, but each iteration scans only the distinct combinations instead of all observations.
    """
    label = col("is_delayed").cast("double").alias("label")
    weighted_df = materialize(train_df.groupBy(*FEATURES, label).count(), "situations")
    if weighted_df.isEmpty():
        return None
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 13
        ),
        LogisticRegression(
            weightCol="count", family="binomial", regParam=0.01, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_df)


def score(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    """Add ``delay_probability`` to the output of ``situations``."""
    if model is None:
        return features_df.withColumn("delay_probability", lit(PRIOR_PROBABILITY))
    probability = vector_to_array(col("probability"))[1].alias("delay_probability")
    scored_df = model.transform(features_df.select(*FEATURES).distinct()).select(
        *FEATURES, probability
    )
    return join_lookup(features_df, scored_df, FEATURES, "inner")


def backtest(positions: DataFrame) -> DataFrame:
    """Score the last day's observations with a model trained only on earlier days."""
    features_df = materialize(situations(positions), "situations")
    is_train = col("event_timestamp") < get_last_day_start(
        features_df, "event_timestamp"
    )
    return score(fit(features_df.filter(is_train)), features_df.filter(~is_train)).drop(
        *FEATURES
    )
