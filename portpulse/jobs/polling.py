"""Incremental processing of a table or log that is appended to in place, which a file stream cannot track.

Each poll appends one batch to its output, using the maximum raw ``seq`` it read as the batch ID. That ID is
also the saved offset, so the rows and the offset are committed atomically, even for an empty batch.
New rows are computed against the full, re-sorted history of their series, so late data is included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.functions.load import Thresholds
from portpulse.models.scoring import LIVE_REPORT_SCHEMA, build_live_report
from portpulse.models.store import load_model
from portpulse.operators.accounting import get_seq_range
from portpulse.operators.cleaning import parse_and_materialize_log
from portpulse.operators.rates import (
    build_features_since,
    build_log_series,
    build_sample_series,
)
from portpulse.schemas import BEFORE_FIRST_SEQ, FEATURES_SCHEMA, SERIES_KEY
from portpulse.sources.scratch import broadcast_if_small
from portpulse.sources.stored import AppendOnlyTable


def _filter_updated_series(df: DataFrame, offset: int) -> DataFrame:
    """Return the full history of every series that has a row after ``offset``."""
    updated_keys = df.where(F.col("seq") > offset).select(*SERIES_KEY).distinct()
    return df.join(broadcast_if_small(updated_keys), list(SERIES_KEY), "left_semi")


def poll_features(
    samples: DataFrame, path: str, initial_offset: int = BEFORE_FIRST_SEQ
) -> DataFrame:
    """Append and return feature rows for the timestamped samples that arrived since the last poll."""
    table = AppendOnlyTable(samples.sparkSession, path, FEATURES_SCHEMA)

    def build_batch(offset: int) -> DataFrame:
        return build_features_since(
            build_sample_series(_filter_updated_series(samples, offset)), offset
        )

    return _process_increment(samples, table, initial_offset, build_batch)


def poll_reports(
    log: DataFrame, model_path: str, path: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Append and return reports on the log rows that arrived since the last poll, or since the model was fitted."""
    saved_model = load_model(log.sparkSession, model_path)

    def build_batch(offset: int) -> DataFrame:
        series = build_log_series(
            _filter_updated_series(parse_and_materialize_log(log), offset)
        )
        return build_live_report(
            saved_model.model,
            build_features_since(series, offset),
            thresholds or saved_model.thresholds,
        )

    return _process_increment(
        log,
        AppendOnlyTable(log.sparkSession, path, LIVE_REPORT_SCHEMA),
        saved_model.next_seq - 1,
        build_batch,
    )


def _process_increment(
    raw_df: DataFrame,
    table: AppendOnlyTable,
    initial_offset: int,
    build_batch: Callable[[int], DataFrame],
) -> DataFrame:
    offset = table.latest_batch(default=initial_offset)
    _, max_seq = get_seq_range(raw_df)
    if max_seq <= offset:
        return table.read().limit(0)
    table.append(build_batch(offset), max_seq)
    return table.read(max_seq)
