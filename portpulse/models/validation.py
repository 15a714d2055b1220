"""Model validation: naive baselines, walk-forward validation and grouped cross-validation.

A random split overstates performance through data leakage: a test row's target is often a training row's lag feature.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.numeric import exact_sum, hash_bucket
from portpulse.models.design import INPUTS, SEED, TARGET, log_transform, select_features
from portpulse.models.linear import LinearModel, fit_least_squares
from portpulse.models.metrics import mae_bytes, r2_log
from portpulse.models.moments import Moments
from portpulse.schemas import SERIES_KEY
from portpulse.sources.local import create_local_df
from portpulse.sources.scratch import materialize

# Maps each naive baseline to the column it uses as its estimate of rx_rate.
BASELINES = {
    "previous_rx": "rx_rate_lag1",
    "previous_tx": "tx_rate_lag1",
    "current_tx": "tx_rate",
}


def compute_baseline_errors(
    features: DataFrame, predictors: tuple[str, ...] = ("previous_rx", "current_tx")
) -> DataFrame:
    """Compute per-switch MAE in bytes and log-scale R-squared for the naive baselines that any model should beat."""
    estimates = features.unpivot(
        ["datapath", "rx_rate"],
        [F.col(BASELINES[name]).alias(name) for name in predictors],
        "predictor",
        "estimate",
    )
    abs_error = F.abs(F.col("estimate") - F.col("rx_rate"))
    return (
        estimates.withColumns(
            {TARGET: F.log1p("rx_rate"), "prediction": F.log1p("estimate")}
        )
        .groupBy("datapath", "predictor")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(abs_error).alias("mae"),
            r2_log(F.max(abs_error) == 0).alias("r2"),
        )
    )


def select_best_baseline_per_port(features: DataFrame) -> DataFrame:
    """Select the baseline with the lowest exact absolute error for each port, breaking ties by ``BASELINES`` order."""
    candidates = (
        F.struct(
            exact_sum(F.abs(F.col(estimate_col) - F.col("rx_rate"))).alias("error"),
            F.lit(priority).alias("place"),
            F.lit(name).alias("predictor"),
        )
        for priority, (name, estimate_col) in enumerate(BASELINES.items())
    )
    return (
        features.groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("n_rows"), F.least(*candidates).alias("best"))
        .withColumn("mae", F.col("best.error").cast("double") / F.col("n_rows"))
        .select(*SERIES_KEY, "n_rows", "best.predictor", "mae")
    )


def _evaluate_per_group(
    df: DataFrame, key: str, train_moments: Mapping[Hashable, Moments]
) -> DataFrame:
    """Fit a linear model per group from ``train_moments`` and evaluate each on its group's rows in a single pass."""

    def get_model_params(model: LinearModel) -> tuple:
        return (
            model.scaler.n_train,
            model.scaler.low,
            model.value_at(model.scaler.low),
            model.slopes(),
        )

    models_df = create_local_df(
        df.sparkSession,
        [
            (group, *get_model_params(fit_least_squares(moments)))
            for group, moments in train_moments.items()
        ],
        f"{key} {dict(df.dtypes)[key]}, n_train BIGINT, low ARRAY<DOUBLE>, at_low DOUBLE, slope ARRAY<DOUBLE>",
    )
    terms = (
        F.col("slope")[i] * (F.col(name) - F.col("low")[i])
        for i, name in enumerate(INPUTS)
    )
    return (
        # Safe to broadcast: one row per fold or calendar date.
        df.join(F.broadcast(models_df), key)
        .withColumn("prediction", sum(terms, F.col("at_low")))
        .groupBy(key, "n_train")
        .agg(
            F.count("*").alias("n_test"), mae_bytes().alias("mae"), r2_log().alias("r2")
        )
    )


def validate_walk_forward(features: DataFrame) -> DataFrame:
    """Evaluate the linear model on each date after fitting it on all earlier dates."""
    dated_df = features.withColumn("test_date", F.to_date("ts"))
    df = log_transform(materialize(select_features(dated_df, "test_date")))
    moments_by_date = Moments.per_group(df, "test_date")
    dates = sorted(moments_by_date)
    cumulative_moments = accumulate(moments_by_date[date] for date in dates[:-1])
    return _evaluate_per_group(
        df, "test_date", dict(zip(dates[1:], cumulative_moments, strict=True))
    )


def cross_validate_by_switch(features: DataFrame, folds: int = 5) -> DataFrame:
    """Evaluate the linear model on each fold of switches after fitting it on the other folds."""
    with_fold_df = features.withColumn(
        "fold", hash_bucket(F.col("datapath"), folds, SEED)
    )
    df = log_transform(materialize(select_features(with_fold_df, "fold")))
    moments_by_fold = Moments.per_group(df, "fold")
    train_moments = {
        fold: [moments for other, moments in moments_by_fold.items() if other != fold]
        for fold in moments_by_fold
    }
    return _evaluate_per_group(
        df,
        "fold",
        {fold: reduce(add, parts) for fold, parts in train_moments.items() if parts},
    )
