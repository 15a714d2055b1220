"""The models' design table: five input features, one target and a deterministic train/test split.

Byte counts span ten orders of magnitude, so models work on ``ln(1 + bytes)``. The inputs include the
bytes sent in the *same* interval, so these models estimate the current load rather than forecast it.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.numeric import hash_bucket
from portpulse.sources.scratch import materialize

# FEATURES lists the raw feature columns. INPUTS lists the corresponding model input columns, in the same order.
FEATURES = ("rx_rate_lag1", "tx_rate_lag1", "tx_rate", "port", "datapath")
INPUTS = ("log_rx_lag", "log_tx_lag", "log_tx", "port", "datapath")
TARGET = "target"

SEED = 42
TEST_PERCENT = 30


class NotEnoughData(ValueError):
    """Raised when too few rows remain after cleaning to train or test a model."""

    def __init__(self, purpose: str = "training") -> None:
        super().__init__(
            f"No {purpose} rows remain. A port needs three usable samples to give its first feature row."
        )


class Regressor(Protocol):
    """A fitted model that predicts the target."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a log-scale ``prediction`` column to a DataFrame that has the input columns."""


def select_features(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the five feature columns, ``rx_rate`` and ``extra_cols``."""
    return features.select(*extra_cols, *FEATURES, "rx_rate")


def log_transform(features: DataFrame) -> DataFrame:
    """Add the log-scaled inputs and target. ``port`` and ``datapath`` are not transformed."""
    source_cols = {
        "log_rx_lag": "rx_rate_lag1",
        "log_tx_lag": "tx_rate_lag1",
        "log_tx": "tx_rate",
        TARGET: "rx_rate",
    }
    return features.withColumns(
        {name: F.log1p(source) for name, source in source_cols.items()}
    )


def split_train_test(
    df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag. Unlike with ``randomSplit``, a row's assignment depends only on its ``seq``."""
    return df.withColumn("is_test", hash_bucket(F.col("seq"), 100, seed) < test_percent)


def build_design_table(features: DataFrame) -> DataFrame:
    """Log-transform the feature table and add the train/test split."""
    return split_train_test(log_transform(features))


def materialize_design_table(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Like ``build_design_table``, but materialized for jobs that read it several times.

    Only the inputs, the target, ``seq``, ``is_test`` and ``extra_cols`` are kept.
    """
    return log_transform(
        materialize(
            select_features(split_train_test(features), "seq", "is_test", *extra_cols)
        )
    )


def filter_train_rows(design: DataFrame) -> DataFrame:
    """Return the training set."""
    return design.where(~F.col("is_test"))


def filter_test_rows(design: DataFrame) -> DataFrame:
    """Return the test set."""
    return design.where("is_test")


def target_stats_agg(rx_bytes: Column) -> Column:
    """Return one aggregate expression that computes the rows of ``compute_target_stats`` over non-null ``rx_bytes``."""
    scales = {"bytes": rx_bytes.cast("double"), "log": F.log1p(rx_bytes)}
    profiles = (
        F.struct(
            F.lit(scale).alias("scale"),
            F.count(value).alias("n_rows"),
            F.avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
            F.stddev_samp(value).alias("std_value"),
        )
        for scale, value in scales.items()
    )
    return F.array(*profiles).alias("profiles")


def compute_target_stats(features: DataFrame) -> DataFrame:
    """Compute the count, mean, maximum and sample standard deviation of the target, in bytes and in log scale."""
    return features.agg(target_stats_agg(F.col("rx_rate"))).select(F.inline("profiles"))
