"""Jobs that train models on the raw log and score with saved models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from time import sleep

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from portpulse.functions.load import DEFAULT_THRESHOLDS, Thresholds
from portpulse.jobs.ingest import read_active_log
from portpulse.models.comparison import (
    ESTIMATORS,
    Estimator,
    select_best_model,
    compare_models,
    build_comparison_table,
    write_comparison,
)
from portpulse.models.design import (
    FEATURES,
    NotEnoughData,
    log_transform,
    select_features,
    split_train_test,
    target_stats_agg,
)
from portpulse.models.metrics import mae_log
from portpulse.models.scoring import predict, build_status_report
from portpulse.models.store import Model, SavedModel, load_model, save_model
from portpulse.models.svr import DEFAULT_SETTINGS, SvrSettings, fit_svr
from portpulse.operators.accounting import differencing_count_aggs, parsing_count_aggs
from portpulse.operators.cleaning import (
    drop_incomplete,
    is_complete,
    parse_and_materialize_log,
    validate_log,
)
from portpulse.operators.rates import (
    build_feature_table,
    lag_features,
    build_log_series,
    compute_valid_rates,
)
from portpulse.schemas import LAG_COLUMNS, SERIES_KEY
from portpulse.sources.filesystem import FileSystem
from portpulse.sources.scratch import materialize
from portpulse.sources.stored import publish_table

_log = logging.getLogger(__name__)


def train_and_compare(
    log: DataFrame, results_path: str, estimators: Mapping[str, Estimator] = ESTIMATORS
) -> DataFrame:
    """Fit the regressors on one train/test split of a raw log, save the comparison as CSV and return it.

    Logs per-stage row counts, target statistics and the best model. The counts and statistics are observed during
    materialization, so they need no extra scan and rejected rows need not be stored.
    """
    spark = log.sparkSession
    parsing_metrics = Observation()
    differencing_metrics = Observation()
    valid_df = (
        validate_log(log)
        .observe(parsing_metrics, *parsing_count_aggs())
        .where(F.col("verdict") == "ok")
    )
    split_df = split_train_test(
        lag_features(
            compute_valid_rates(
                build_log_series(materialize(valid_df.drop("original", "clock")))
            )
        ).rows
    )
    target = F.when(is_complete(LAG_COLUMNS), F.col("rx_rate"))
    lagged_df = split_df.observe(
        differencing_metrics,
        *differencing_count_aggs(),
        F.to_json(target_stats_agg(target)).alias("target"),
    )
    features = materialize(
        select_features(drop_incomplete(lagged_df, LAG_COLUMNS), "is_test")
    )
    if not differencing_metrics.get["train"]:
        raise NotEnoughData
    counts = parsing_metrics.get | differencing_metrics.get
    _log.info("Target: %s", counts.pop("target"))
    _log.info("Rows per stage: %s", counts)
    scores = compare_models(log_transform(features), estimators)
    write_comparison(spark, scores, results_path)
    _log.info("Best model: %s", select_best_model(scores))
    return build_comparison_table(spark, scores)


def fit_live_model(
    log: DataFrame,
    model_path: str,
    fit_fn: Callable[[DataFrame], Model] = fit_svr,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Fit a model on an entire raw log and save it with the next unprocessed ``seq``.

    The log is read once, so the model and offset come from the same snapshot even under concurrent appends. Returns
    a summary of the reloaded model with one row per feature; its training error is evaluated lazily.
    """
    spark = log.sparkSession
    parsed = parse_and_materialize_log(log)
    features = materialize(
        select_features(build_feature_table(build_log_series(parsed)))
    )
    model = fit_fn(log_transform(features))
    raw_row_count, max_seq = parsed.agg(F.count("*"), F.max("seq")).collect()[0]
    save_model(spark, SavedModel(model, max_seq + 1, thresholds), model_path)

    saved_model = load_model(spark, model_path)
    scaler = saved_model.model.scaler
    scaler_params = {
        "feature": list(FEATURES),
        "center": scaler.center,
        "spread": scaler.spread,
    }
    counts = {
        "n_train": scaler.n_train,
        "raw_rows": raw_row_count,
        "next_seq": saved_model.next_seq,
    }
    mae_df = predict(saved_model.model, features).agg(mae_log().alias("mae_log"))
    return mae_df.select(
        F.inline(F.arrays_zip(*map(F.lit, scaler_params.values()))).alias(
            *scaler_params
        ),
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
        "mae_log",
    )


def ensure_live_model(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    numbered: bool,
    poll_seconds: float | None,
    settings: SvrSettings = DEFAULT_SETTINGS,
) -> None:
    """Fit a model if none exists at ``model_path``, retrying until the log exists and has training rows.

    If ``poll_seconds`` is None, raise ``NotEnoughData`` instead of retrying.
    """
    while not FileSystem(spark, model_path).exists(model_path):
        try:
            if not FileSystem(spark, log_path).names(log_path):
                raise NotEnoughData
            fit_live_model(
                read_active_log(spark, log_path, numbered),
                model_path,
                partial(fit_svr, settings=settings),
            )
        except NotEnoughData:
            if poll_seconds is None:
                raise
            _log.info("Waiting for rows to train on in %s", log_path)
            sleep(poll_seconds)


def publish_status_report(
    features: DataFrame, model_path: str, report_path: str
) -> DataFrame:
    """Score timestamped feature rows with a saved model, publish the report and return it."""
    saved_model = load_model(features.sparkSession, model_path)
    report = build_status_report(saved_model.model, features, saved_model.thresholds)
    columns = (
        "seq",
        "ts",
        *SERIES_KEY,
        "predicted",
        "predicted_bytes",
        "actual",
        "status",
    )
    return publish_table(report.select(*columns), report_path)
