"""Scoring of feature rows with a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.load import DEFAULT_THRESHOLDS, Thresholds
from portpulse.functions.numeric import log_to_bytes, whole_bytes
from portpulse.models.design import Regressor, log_transform
from portpulse.models.metrics import ZERO_ERROR_TOLERANCE, mae_bytes, r2_log, residual
from portpulse.operators.congestion import crosstab_statuses
from portpulse.schemas import SERIES_KEY

LIVE_REPORT_SCHEMA = "seq BIGINT, datapath BIGINT, port BIGINT, predicted BIGINT, actual BIGINT, status STRING"

# The largest double that fits in a BIGINT.
_MAX_PREDICTED_BYTES = 2.0**63 - 1024


def predict(model: Regressor, features: DataFrame) -> DataFrame:
    """Add the model output as ``prediction`` (log scale) and ``predicted`` (bytes)."""
    return model.transform(log_transform(features)).withColumn(
        "predicted", log_to_bytes(F.col("prediction"))
    )


def build_status_report(
    model: Regressor, features: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``predicted``, its integer value ``predicted_bytes``, the ``actual`` bytes and their ``status``.

    The status is always derived from the actual value; the prediction is included only for comparison.
    """
    rx_rate = F.col("rx_rate")
    return predict(model, features).withColumns(
        {
            "predicted_bytes": whole_bytes(F.col("predicted")),
            "actual": rx_rate,
            "status": thresholds.status(rx_rate),
        }
    )


def build_live_report(
    model: Regressor, features: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Format ``build_status_report`` output for the monitor, with ``predicted`` as an integer capped to fit BIGINT."""
    predicted = whole_bytes(F.least("predicted", F.lit(_MAX_PREDICTED_BYTES))).alias(
        "predicted"
    )
    return build_status_report(model, features, thresholds).select(
        "seq", *SERIES_KEY, predicted, "actual", "status"
    )


def compute_errors_by_switch(model: Regressor, features: DataFrame) -> DataFrame:
    """Compute MAE in bytes, log-scale R-squared and ``bias`` per switch. A positive bias means the model underestimates."""
    return (
        predict(model, features)
        .groupBy("datapath")
        .agg(
            F.count("*").alias("n_rows"),
            mae_bytes().alias("mae"),
            r2_log().alias("r2"),
            F.avg(residual()).alias("bias"),
        )
    )


def compute_status_confusion_matrix(model: Regressor, features: DataFrame) -> DataFrame:
    """Count rows by actual and predicted status."""
    matrix = crosstab_statuses(
        predict(model, features), F.col("rx_rate"), F.col("predicted")
    )
    return matrix.toDF("actual_status", "predicted_status", "n_rows", "share")


def detect_anomalies(
    model: Regressor, features: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return rows whose ``score`` (residual divided by the overall RMSE) exceeds ``threshold`` in absolute value."""
    scored_df = predict(model, features)
    rmse = scored_df.agg(F.sqrt(F.avg(residual() * residual()))).collect()[0][0] or 0.0
    score = residual() / rmse if rmse >= ZERO_ERROR_TOLERANCE else F.lit(0.0)
    return scored_df.withColumn("score", score).where(F.abs("score") > threshold)
