"""Queries that read, validate and ingest raw logs and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.jobs import features as feature_jobs
from portpulse.jobs import ingest
from portpulse.models.design import split_train_test
from portpulse.operators import accounting, cleaning
from portpulse.operators.log_lines import split_fields, with_arrival_order
from portpulse.operators.rates import (
    lag_features,
    build_log_series,
    compute_valid_rates,
)
from portpulse.plans import inputs
from portpulse.plans.shared_sql import (
    REPLY_ENTRIES_CTE,
    IS_TEST_EXPR,
    LOG_LINES_CTE,
    LOG_FEATURES_CTES,
    STATUS_EXPR,
    TYPED_FIELD_EXPRS,
    VALIDATED_LOG_CTES,
    series_sql,
)
from portpulse.schemas import LOG_FIELDS
from portpulse.sources import tables
from portpulse.sources.csv_log import PLAIN, append_counter_log, read_counter_log
from portpulse.sources.log_files import explode_file_lines
from portpulse.sources.scratch import new_scratch_path


def preview_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows of the counter log."""
    return cleaning.preview(tables.counter_log(spark, data_dir))


PREVIEW_LOG_SQL = "SELECT * FROM counter_log ORDER BY seq LIMIT 5"


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data line of the raw log files, split into fields and numbered in arrival order."""
    lines_df = with_arrival_order(explode_file_lines(tables.log_files(spark, data_dir)))
    return split_fields(lines_df).select("seq", "file_name", "n_fields", *LOG_FIELDS)


READ_LOG_FILES_SQL = f"""WITH {LOG_LINES_CTE}
SELECT row_number() OVER (ORDER BY modified_at, file_name, place) - 1 AS seq, * EXCLUDE (modified_at, place)
FROM lines"""


def export_counter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the timestamped samples to a plain CSV log, for tools that only read that format, and read it back."""
    path = new_scratch_path(spark, "log")
    samples_df = cleaning.drop_management_port(tables.port_stats(spark, data_dir))
    append_counter_log(cleaning.format_clock(samples_df), path, PLAIN)
    return read_counter_log(spark, path, PLAIN)


EXPORT_COUNTER_LOG_SQL = """
SELECT strftime(ts, '%H:%M:%S') AS clock, datapath::VARCHAR AS datapath, port::VARCHAR AS port,
       rx_bytes::VARCHAR AS rx_bytes, tx_bytes::VARCHAR AS tx_bytes
FROM port_stats s WHERE s.port IS DISTINCT FROM 4294967294"""


def validate_counter_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text log, write valid rows, quarantine invalid rows, and return each row's validation result."""
    output_dir = new_scratch_path(spark, "validation")
    return ingest.publish_and_quarantine_log(
        tables.counter_log(spark, data_dir),
        f"{output_dir}/samples",
        f"{output_dir}/quarantine",
    )


VALIDATE_COUNTER_LOG_SQL = f"WITH {VALIDATED_LOG_CTES} SELECT * FROM validated"


def log_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV log and write the feature table shared by training and live scoring."""
    return feature_jobs.publish_log_features(
        inputs.load_csv_log(spark, data_dir), new_scratch_path(spark, "features")
    )


LOG_TO_FEATURES_SQL = f"""WITH {LOG_FEATURES_CTES}
SELECT seq, (TIME '00:00' + to_seconds(ts))::VARCHAR AS clock, datapath, port,
       rx_rate, tx_rate, rx_rate_lag1, tx_rate_lag1
FROM features"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows at each cleaning stage and in the train and test splits."""
    parsed_df = cleaning.parse_and_materialize_log(tables.counter_log(spark, data_dir))
    return accounting.count_rows_by_stage(
        parsed_df,
        split_train_test(
            lag_features(compute_valid_rates(build_log_series(parsed_df))).rows
        ),
    )


STAGE_COUNTS_SQL = f"""WITH {LOG_FEATURES_CTES}
SELECT 'raw' AS stage, count(*) AS n_rows FROM counter_log
UNION ALL SELECT 'management', count(*) FROM validated WHERE verdict = 'management'
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'cleaned', count(*) FROM rates
UNION ALL SELECT 'features', count(*) FROM features
UNION ALL SELECT 'train', count(*) FROM features WHERE NOT {IS_TEST_EXPR}
UNION ALL SELECT 'test', count(*) FROM features WHERE {IS_TEST_EXPR}"""


def unwrap_log_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day index and seconds since the start of day 0 for each log row with a valid time of day."""
    return cleaning.unwrap_midnight_rollovers(tables.counter_log(spark, data_dir))


UNWRAP_LOG_DAYS_SQL = f"""WITH {VALIDATED_LOG_CTES},
jumps AS (SELECT *, second_of_day - lag(second_of_day) OVER (ORDER BY seq) AS jump
          FROM typed WHERE second_of_day IS NOT NULL)
SELECT seq, sum(CASE WHEN jump < -43200 THEN 1 WHEN jump > 43200 THEN -1 ELSE 0 END) OVER (ORDER BY seq)::BIGINT
           AS day_index, day_index * 86400 + second_of_day AS log_second
FROM jumps"""


def import_dated_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw log files into a table of deduplicated, timestamped samples, quarantining invalid lines."""
    return ingest.import_log_files(
        explode_file_lines(tables.log_files(spark, data_dir)),
        new_scratch_path(spark, "import"),
    )


IMPORT_DATED_LOG_FILES_SQL = f"""WITH {LOG_LINES_CTE},
typed AS (SELECT modified_at, {TYPED_FIELD_EXPRS} FROM lines WHERE n_fields = 5),
dated AS (SELECT *, modified_at::DATE + to_seconds(second_of_day) AS same_day
          FROM typed WHERE COLUMNS(*) IS NOT NULL AND port <> 4294967294)
SELECT if(same_day > modified_at, same_day - INTERVAL 1 DAY, same_day) AS ts,
       datapath, port, rx_bytes, tx_bytes, count(*) AS copies
FROM dated GROUP BY ALL"""


def flatten_port_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the replies into a table with one row per port reading, deduplicating redelivered replies."""
    return ingest.append_new_readings(
        tables.port_replies(spark, data_dir), new_scratch_path(spark, "readings")
    )


FLATTEN_PORT_REPLIES_SQL = f"WITH {REPLY_ENTRIES_CTE} SELECT DISTINCT * FROM entries"


def replies_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the replies to a CSV log, then count each port's Normal, High and Congested intervals from it."""
    return feature_jobs.log_replies_and_summarize_status(
        tables.port_replies(spark, data_dir), new_scratch_path(spark, "log")
    )


REPLIES_TO_STATUS_SQL = f"""WITH {REPLY_ENTRIES_CTE},
logged AS (SELECT *, row_number() OVER (ORDER BY strftime(ts, '%H:%M:%S'), reply_id, entry_index) AS seq
           FROM entries WHERE COLUMNS(*) IS NOT NULL),
{series_sql("logged", "seq")},
labelled AS (SELECT *, {STATUS_EXPR} AS status FROM features)
SELECT datapath, port, count(*) FILTER (status = 'Normal') AS n_normal, count(*) FILTER (status = 'High') AS n_high,
       count(*) FILTER (status = 'Congested') AS n_congested, arg_max(status, seq) AS last_status
FROM labelled GROUP BY ALL"""
