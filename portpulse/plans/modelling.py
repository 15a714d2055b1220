"""Queries that prepare, fit, tune and evaluate the models that predict received bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.functions.load import Thresholds
from portpulse.jobs import polling, releases, training
from portpulse.models import design, linear, scoring, svr, trees, tuning, validation
from portpulse.models.design import (
    INPUTS,
    TARGET,
    filter_test_rows,
    log_transform,
    filter_train_rows,
)
from portpulse.models.moments import Moments
from portpulse.models.scaling import Scaler
from portpulse.models.store import SavedModel, save_model
from portpulse.operators.accounting import get_seq_midpoint
from portpulse.plans import inputs
from portpulse.plans.shared_sql import DATED_FEATURES_CTES, IS_TEST_EXPR
from portpulse.schemas import SERIES_KEY
from portpulse.sources import tables
from portpulse.sources.scratch import new_scratch_path

_DESIGN = f"""{DATED_FEATURES_CTES},
design AS (SELECT seq, ln(1 + rx_rate_lag1::DOUBLE) AS log_rx_lag, ln(1 + tx_rate_lag1::DOUBLE) AS log_tx_lag,
                  ln(1 + tx_rate::DOUBLE) AS log_tx, port, datapath, ln(1 + rx_rate::DOUBLE) AS target,
                  {IS_TEST_EXPR} AS is_test FROM features)"""


def _materialize_model_inputs(
    spark: SparkSession, data_dir: str, *also: str
) -> DataFrame:
    """Materialize the log-scaled features with their train/test split, so repeated reads do not recompute them."""
    return design.materialize_design_table(inputs.features(spark, data_dir), *also)


def target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression target's count, mean, maximum and standard deviation, in bytes and in log scale."""
    return design.compute_target_stats(inputs.features(spark, data_dir))


TARGET_STATS_SQL = f"""WITH {_DESIGN}
SELECT 'bytes' AS scale, count(*) AS n_rows, avg(rx_rate) AS mean_value, max(rx_rate)::DOUBLE AS max_value,
       stddev_samp(rx_rate) AS std_value FROM features
UNION ALL SELECT 'log', count(*), avg(target), max(target), stddev_samp(target) FROM design"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features and the target with a deterministic 70/30 train/test split."""
    return design.build_design_table(inputs.features(spark, data_dir)).select(
        "seq", *INPUTS, TARGET, "is_test"
    )


SPLIT_TRAIN_TEST_SQL = f"WITH {_DESIGN} SELECT * FROM design"


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all rows using training-set statistics only; return no rows if the training set is empty."""
    design_df = _materialize_model_inputs(spark, data_dir)
    scaler = Scaler.from_moments(
        Moments.of(filter_train_rows(design_df), INPUTS), allow_empty=True
    )
    return design_df.where(F.lit(scaler.n_train > 0)).select(
        "seq", "is_test", *scaler.scaled()
    )


def _standardized_sql(name: str) -> str:
    aggregates = ("min", "max", "avg", "stddev_pop")
    minimum, maximum, mean, stddev = (
        f"{aggregate}({name}) FILTER (NOT is_test) OVER ()" for aggregate in aggregates
    )
    return f"if({minimum} = {maximum}, {name} - {minimum}, ({name} - {mean}) / {stddev}) AS z_{name.removeprefix('log_')}"


STANDARDIZE_FEATURES_SQL = f"""WITH {_DESIGN}
SELECT seq, is_test, {", ".join(map(_standardized_sql, INPUTS))} FROM design QUALIFY NOT bool_and(is_test) OVER ()"""


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-switch error metrics for two naive baselines that any model should outperform."""
    return validation.compute_baseline_errors(inputs.features(spark, data_dir))


BASELINE_ERRORS_SQL = f"""WITH {DATED_FEATURES_CTES},
estimates AS (SELECT datapath, rx_rate, ln(1 + rx_rate::DOUBLE) AS target,
                     unnest(['previous_rx', 'current_tx']) AS predictor, unnest([rx_rate_lag1, tx_rate]) AS estimate
              FROM features)
SELECT datapath, predictor, count(*) AS n_rows, avg(abs(estimate - rx_rate)) AS mae,
       if(min(rx_rate) = max(rx_rate), bool_and(estimate = rx_rate)::DOUBLE,
          1 - avg((ln(1 + estimate::DOUBLE) - target) ** 2) / var_pop(target)) AS r2
FROM estimates GROUP BY ALL"""


def best_baseline_per_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive baseline with the lowest mean absolute error for each port."""
    return validation.select_best_baseline_per_port(inputs.features(spark, data_dir))


BEST_BASELINE_PER_PORT_SQL = f"""WITH {DATED_FEATURES_CTES},
errors AS (SELECT datapath, port, count(*) AS n_rows, [sum(abs(rx_rate_lag1 - rx_rate)),
                  sum(abs(tx_rate_lag1 - rx_rate)), sum(abs(tx_rate - rx_rate))] AS sums FROM features GROUP BY ALL)
SELECT datapath, port, n_rows,
       ['previous_rx', 'previous_tx', 'current_tx'][list_position(sums, list_min(sums))] AS predictor,
       list_min(sums) / n_rows AS mae
FROM errors"""


def train_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job: fit four regressors on the same split of the CSV log and save their comparison."""
    results_path = f"{new_scratch_path(spark, 'training')}/comparison.csv"
    return training.train_and_compare(
        inputs.load_csv_log(spark, data_dir), results_path
    )


def fit_live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the live monitor's model on the full log, and return its scaling, offset and error."""
    return training.fit_live_model(
        tables.counter_log(spark, data_dir),
        f"{new_scratch_path(spark, 'model')}/live.json",
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression on the training set and return its standardized coefficients."""
    return linear.fit_linear(
        filter_train_rows(design.build_design_table(inputs.features(spark, data_dir)))
    ).coefficients(spark)


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-6 decision tree on the training set and return the leaf and prediction for every row."""
    design_df = _materialize_model_inputs(spark, data_dir)
    predictions_df = trees.fit_tree(filter_train_rows(design_df)).transform(design_df)
    return predictions_df.select(
        "seq", "is_test", TARGET, F.col("leaf").cast("long"), "prediction"
    )


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 50 trees and return its test-set predictions."""
    design_df = _materialize_model_inputs(spark, data_dir)
    return (
        trees.fit_forest(filter_train_rows(design_df))
        .transform(filter_test_rows(design_df))
        .select("seq", TARGET, "prediction")
    )


def fit_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a support vector regressor (SVR) with an RBF kernel and return its test-set predictions."""
    design_df = _materialize_model_inputs(spark, data_dir)
    return (
        svr.fit_svr(filter_train_rows(design_df))
        .transform(filter_test_rows(design_df))
        .select("seq", TARGET, "prediction")
    )


def fit_linear_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVR, whose loss is robust to outliers from counter glitches, and return its coefficients."""
    model, objective = svr.fit_linear_svr(_materialize_model_inputs(spark, data_dir))
    return model.coefficients(spark).withColumn("objective", F.lit(objective))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear model, then reload it to score the full history and write the status report."""
    design_df = _materialize_model_inputs(spark, data_dir, "ts")
    output_dir = new_scratch_path(spark, "scoring")
    save_model(
        spark,
        SavedModel(linear.fit_linear(filter_train_rows(design_df))),
        f"{output_dir}/linear.json",
    )
    return training.publish_status_report(
        design_df, f"{output_dir}/linear.json", f"{output_dir}/report"
    )


def predicted_status_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's test-set confusion matrix of predicted versus actual status."""
    design_df = _materialize_model_inputs(spark, data_dir)
    return scoring.compute_status_confusion_matrix(
        linear.fit_linear(filter_train_rows(design_df)), filter_test_rows(design_df)
    )


def model_errors_by_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's test error per switch, to show where a single network-wide model fits poorly."""
    design_df = _materialize_model_inputs(spark, data_dir)
    return scoring.compute_errors_by_switch(
        linear.fit_linear(filter_train_rows(design_df)), filter_test_rows(design_df)
    )


def report_new_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a decision tree on the first half of the log, then score the second half in one catch-up poll."""
    log_df = tables.counter_log(spark, data_dir)
    output_dir = new_scratch_path(spark, "poll")
    training.fit_live_model(
        log_df.where(F.col("seq") <= get_seq_midpoint(log_df)),
        f"{output_dir}/tree.json",
        trees.fit_tree,
    )
    return polling.poll_reports(
        log_df, f"{output_dir}/tree.json", f"{output_dir}/reports"
    )


def prediction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals whose received bytes have large residuals under a linear model fitted on all rows."""
    design_df = _materialize_model_inputs(spark, data_dir, "ts")
    return scoring.detect_anomalies(linear.fit_linear(design_df), design_df).select(
        "seq", "ts", *SERIES_KEY, "rx_rate", "score"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's error for each day, training on earlier days only."""
    return validation.validate_walk_forward(inputs.features(spark, data_dir))


def cross_validate_by_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's error on held-out switches, using five-fold grouped cross-validation."""
    return validation.cross_validate_by_switch(inputs.features(spark, data_dir))


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five features by forward selection with the linear model."""
    return linear.forward_selection(log_transform(inputs.features(spark, data_dir)))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five features by random forest feature importance."""
    return trees.feature_importance(
        filter_train_rows(_materialize_model_inputs(spark, data_dir))
    )


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision trees of depth 2, 4, 6 and 8 by their held-out error in bytes."""
    return tuning.tune_depth(_materialize_model_inputs(spark, data_dir))


def tune_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the SVR's cost, epsilon and kernel width, then save a full refit with the best hyperparameters."""
    return releases.tune_and_save(
        inputs.features(spark, data_dir),
        f"{new_scratch_path(spark, 'model')}/tuned.json",
    )


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a smoother SVR and a depth-5 tree as challengers to the default model, and promote the best model.

    The released model classifies a port as High from 5 Mbit/s and as Congested from 500 Mbit/s.
    """
    challengers = {
        "svr": svr.SvrSettings(cost=10.0, epsilon=0.1, gamma=0.1),
        "tree": releases.TreeSettings(5),
    }
    path = f"{new_scratch_path(spark, 'model')}/release.json"
    return releases.promote(
        inputs.features(spark, data_dir),
        path,
        challengers,
        Thresholds(3_125_000, 312_500_000),
    )
