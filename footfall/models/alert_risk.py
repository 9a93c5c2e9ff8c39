"""Predict the probability that an area at or below its warning threshold exceeds it within 30 minutes."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE, time_literal, units_between
from footfall.functions.scans import is_entry, step
from footfall.operators.headcount import headcount_per_scan
from footfall.operators.thresholds import with_thresholds
from footfall.operators.traffic import aggregate_per_period
from footfall.session import materialize

CHECK_INTERVAL = 15 * MINUTE
HORIZON_CHECKS = 2


def build_risk_samples(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Build one sample per area and 15-minute interval that has scans and ends at or below the warning threshold.

    The `exceeded` label looks ahead; the feature columns use only data from before `check_time`.
    """
    intervals = aggregate_per_period(
        headcount_per_scan(events),
        ["area_id"],
        CHECK_INTERVAL,
        F.max_by("current_visitors", "place").alias("current_visitors"),
        F.max_by("balance", "place").alias("balance"),
        F.max("current_visitors").alias("peak"),
        F.count_if(is_entry()).alias("entries"),
        F.sum(step()).alias("net_change"),
    ).withColumnRenamed("window_end", "check_time")
    area_window = Window.partitionBy("area_id").orderBy(
        units_between(time_literal(datetime.min), "check_time", CHECK_INTERVAL)
    )
    intervals = intervals.withColumns(
        {
            "coming_peak": F.max("peak").over(
                area_window.rangeBetween(1, HORIZON_CHECKS)
            ),
            "hour_peak": F.max("peak").over(area_window.rangeBetween(-3, 0)),
            "hour_entries": F.sum("entries").over(area_window.rangeBetween(-3, 0)),
        }
    )
    warning_threshold = F.col("warning_threshold")
    return (
        with_thresholds(intervals, thresholds)
        .filter(F.col("current_visitors") <= warning_threshold)
        .withColumn(
            "exceeded",
            F.coalesce(F.col("coming_peak") > warning_threshold, F.lit(False)),
        )
    )


def _feature_columns() -> list[Column]:
    """Return features describing remaining capacity, both absolute and relative to recent inflow."""
    capacity = F.col("warning_threshold") + 1.0
    remaining_capacity = capacity - F.col("balance")
    return [
        F.log(remaining_capacity),
        F.log(capacity),
        F.col("current_visitors") / capacity,
        F.least(F.col("hour_peak") / capacity, F.lit(2.0)),
        F.log1p("entries"),
        F.log1p("hour_entries"),
        F.asinh(F.col("net_change") / remaining_capacity),
        F.log1p(F.col("entries") / remaining_capacity),
    ]


def predict_risk(
    events: DataFrame, thresholds: DataFrame, start: datetime
) -> DataFrame:
    """Predict `risk` at each check from `start` onwards, using logistic regression fit on labels known by `start`."""
    samples = materialize(build_risk_samples(events, thresholds))
    train_df = samples.filter(
        F.col("check_time") <= time_literal(start - HORIZON_CHECKS * CHECK_INTERVAL)
    ).select(
        array_to_vector(F.array(*_feature_columns())).alias("features"),
        F.col("exceeded").cast("double").alias("label"),
    )
    base_rate = train_df.agg(F.avg("label")).collect()[0][0] or 0.0
    if 0 < base_rate < 1:
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df)
        weighted_features = (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, _feature_columns())
        )
        log_odds = sum(weighted_features) + model.intercept
        risk = 1 / (1 + F.exp(-log_odds))
    else:
        risk = F.lit(base_rate)
    scoring_df = samples.filter(F.col("check_time") >= time_literal(start))
    return scoring_df.select(
        "area_id", "check_time", "current_visitors", "exceeded", risk.alias("risk")
    )
