"""Forecasting models, which use only data available before the interval they predict."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.load import is_congested, load_status_label
from portpulse.functions.numeric import log_to_bytes
from portpulse.models.design import (
    TARGET,
    NotEnoughData,
    build_design_table,
    filter_test_rows,
    log_transform,
    filter_train_rows,
)
from portpulse.models.linear import fit_least_squares
from portpulse.models.moments import Moments
from portpulse.operators.ordered import OrderedGroups, running_sum
from portpulse.schemas import SERIES_KEY
from portpulse.sources.scratch import materialize

_LOG_LAGS = ("log_rx_lag", "log_tx_lag")
_LOG_RATES = (TARGET, "log_tx")

# At this weight, even the largest BIGINT rate has a negligible effect on the smoothed level.
_NEGLIGIBLE_WEIGHT = 1e-40


def per_port_models(features: DataFrame) -> DataFrame:
    """Fit a per-port least-squares regression of log load on its previous value, using only aggregations."""
    x = F.col("log_rx_lag")
    y = F.col(TARGET)
    slope = F.col("slope")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    port_stats = (
        log_transform(features)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.when(both_vary, F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
            .otherwise(0.0)
            .alias("slope"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.var_pop(y).alias("variance"),
            F.covar_pop(x, y).alias("covariance"),
        )
    )
    return port_stats.select(
        *SERIES_KEY,
        "n_rows",
        "slope",
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.sqrt(
            F.greatest(F.col("variance") - slope * F.col("covariance"), F.lit(0.0))
        ).alias("rmse"),
    )


def multi_step_forecast(features: DataFrame, steps: int = 12) -> DataFrame:
    """Recursively forecast each port's rx and tx rates with a single network-wide linear autoregressive model.

    Applying the model n times equals the nth power of its transition matrix, so all steps are computed in one
    projection of each port's latest row.
    """
    log_features = materialize(
        log_transform(features).select(
            *SERIES_KEY, "ts", "seq", *_LOG_LAGS, *_LOG_RATES
        )
    )
    moments = Moments.of(log_features, (*_LOG_LAGS, *_LOG_RATES))
    transition = np.eye(3)
    if moments.count:
        models = (fit_least_squares(moments, _LOG_LAGS, rate) for rate in _LOG_RATES)
        transition[:2] = [
            [*model.slopes(), model.value_at([0.0, 0.0])] for model in models
        ]
    powers = [
        np.linalg.matrix_power(transition, step + 1)[:2].tolist()
        for step in range(steps)
    ]

    def forecast(index: int) -> Column:
        weights = F.col("power")[index]
        return log_to_bytes(
            weights[0] * F.col(TARGET) + weights[1] * F.col("log_tx") + weights[2]
        )

    latest = log_features.groupBy(*SERIES_KEY).agg(
        *(F.max_by(name, F.struct("ts", "seq")).alias(name) for name in _LOG_RATES)
    )
    return latest.select(
        "*", F.posexplode(F.lit(powers)).alias("index", "power")
    ).select(
        *SERIES_KEY,
        (F.col("index") + 1).alias("step"),
        forecast(0).alias("rx_forecast"),
        forecast(1).alias("tx_forecast"),
        load_status_label(forecast(0)).alias("status"),
    )


def forecast_exponential_smoothing(
    rates: OrderedGroups, alpha: float = 0.3
) -> DataFrame:
    """Return each port's exponentially smoothed load and the MAE of its one-step-ahead forecasts.

    The recurrence is sequential, but the weight of old values decays exponentially. Each series is split
    into blocks long enough that a block's final level is effectively independent of its initial level.
    Each block then needs only the previous block's final level, so all blocks are smoothed in parallel.
    """
    block_size = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(1 - alpha))
    values, block = F.col("values"), F.col("block")

    def smooth(initial_level: Column) -> Column:
        def update_state(state: Column, value: Column) -> Column:
            level = alpha * value + (1 - alpha) * state.level
            return F.struct(
                level.alias("level"),
                (state.error + F.abs(value - state.level)).alias("error"),
            )

        return F.aggregate(
            values,
            F.struct(initial_level.alias("level"), F.lit(0.0).alias("error")),
            update_state,
        )

    ordered_values = F.sort_array(
        F.collect_list(
            F.struct("place", F.col("rx_rate").cast("double").alias("value"))
        )
    )["value"]
    blocks = (
        rates.scan(place=running_sum(F.lit(1)))
        .rows.groupBy(*SERIES_KEY, F.ceil(F.col("place") / block_size).alias("block"))
        .agg(ordered_values.alias("values"))
    )
    current_block = F.struct(block, values, F.lit(None).alias("start"))
    final_level = smooth(values[0]).level
    next_block_start = F.struct(
        (block + 1).alias("block"),
        F.lit(None).alias("values"),
        final_level.alias("start"),
    )
    smoothed = (
        blocks.select(*SERIES_KEY, F.inline(F.array(current_block, next_block_start)))
        .groupBy(*SERIES_KEY, "block")
        .agg(F.any_value(values, True).alias("values"), F.max("start").alias("start"))
        .where(values.isNotNull())
        .withColumn("end", smooth(F.coalesce("start", values[0])))
    )
    n_samples = F.sum(F.size(values))
    return smoothed.groupBy(*SERIES_KEY).agg(
        n_samples.alias("n_samples"),
        F.max_by("end.level", "block").alias("forecast"),
        F.try_divide(F.sum("end.error"), n_samples - 1).alias("mae"),
    )


def predict_congestion_probability(features: DataFrame) -> DataFrame:
    """Predict the congestion ``probability`` for each test row whose port was uncongested in the previous interval.

    Uses logistic regression on the two log-scaled lag features, with an L2 penalty of half the sum of squared weights.
    """
    candidates = build_design_table(
        features.where(~is_congested("rx_rate_lag1"))
    ).withColumn("congested", is_congested())
    design = materialize(
        candidates.select("seq", *SERIES_KEY, *_LOG_LAGS, "congested", "is_test")
    )
    train = filter_train_rows(design).select(
        array_to_vector(F.array(*_LOG_LAGS)).alias("features"),
        F.col("congested").cast("double").alias("label"),
    )
    n_train, base_rate = train.agg(F.count("*"), F.avg("label")).collect()[0]
    if not n_train:
        raise NotEnoughData
    probability = F.lit(base_rate)
    if 0 < base_rate < 1:
        # MLlib averages the loss over rows, so divide the penalty by the row count to match.
        model = LogisticRegression(
            regParam=1 / n_train, standardization=False, tol=1e-10
        ).fit(train)
        weights = model.coefficients.toArray().tolist()
        terms = (
            weight * F.col(name)
            for weight, name in zip(weights, _LOG_LAGS, strict=True)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return filter_test_rows(design).select(
        "seq", *SERIES_KEY, "congested", probability.alias("probability")
    )
