"""Queries for per-port forecasting and for clustering ports by usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.models import clustering, forecast
from portpulse.plans import inputs
from portpulse.plans.shared_sql import DATED_FEATURES_CTES


def per_port_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate one-step-ahead forecasting model for each port."""
    return forecast.per_port_models(inputs.features(spark, data_dir))


PER_PORT_MODELS_SQL = f"""WITH {DATED_FEATURES_CTES},
points AS (SELECT datapath, port, ln(1 + rx_rate_lag1::DOUBLE) AS x, ln(1 + rx_rate::DOUBLE) AS y FROM features),
fits AS (SELECT datapath, port, count(*) AS n_rows,
                if(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), 0) AS slope,
                avg(y) - slope * avg(x) AS intercept FROM points GROUP BY datapath, port)
SELECT fits.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM fits JOIN points USING (datapath, port) GROUP BY ALL"""


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each port's next interval with exponential smoothing and report the historical MAE."""
    return forecast.forecast_exponential_smoothing(inputs.load_rates(spark, data_dir))


SMOOTHED_FORECAST_SQL = f"""WITH {DATED_FEATURES_CTES},
folded AS (SELECT datapath, port, count(*) AS n_samples,
                  list_reduce(list([rx_rate::DOUBLE, 0] ORDER BY ts, seq),
                              lambda state, next: [0.3 * next[1] + 0.7 * state[1], state[2] + abs(next[1] - state[1])])
                      AS state
           FROM rates GROUP BY datapath, port)
SELECT datapath, port, n_samples, state[1] AS forecast, state[2] / nullif(n_samples - 1, 0) AS mae FROM folded"""


def multi_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each port's load and status for the next twelve polls."""
    return forecast.multi_step_forecast(inputs.features(spark, data_dir))


def congestion_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an uncongested port becomes congested in its next interval, on held-out rows."""
    return forecast.predict_congestion_probability(inputs.features(spark, data_dir))


def cluster_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ports into four usage classes learned from their traffic rather than from fixed thresholds."""
    return clustering.cluster_ports(inputs.load_rates(spark, data_dir).rows)
