"""Live monitor: train once on the existing log, then score each new row."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portpulse.functions.clock import MINUTE
from portpulse.functions.load import Thresholds
from portpulse.jobs.ingest import lines_to_sequenced_log
from portpulse.jobs.training import ensure_live_model
from portpulse.models.scoring import LIVE_REPORT_SCHEMA, build_live_report
from portpulse.models.store import load_model
from portpulse.models.svr import DEFAULT_SETTINGS, SvrSettings
from portpulse.operators.cleaning import validate_log
from portpulse.schemas import COUNTER_COLUMNS, SERIES_KEY
from portpulse.sources.csv_log import stream_counter_log
from portpulse.sources.local import create_local_df
from portpulse.sources.log_files import stream_folder_lines
from portpulse.sources.scratch import cached
from portpulse.sources.stored import AppendOnlyTable, VersionedValue
from portpulse.streaming.clock_state import ClockState
from portpulse.streaming.runner import Run

POLLS_SCHEMA = "added BIGINT, next_seq BIGINT"

_log = logging.getLogger(__name__)


def monitor(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    output: str,
    run: Run,
    numbered: bool = False,
    partition_seconds: int = 15 * MINUTE,
    settings: SvrSettings = DEFAULT_SETTINGS,
    thresholds: Thresholds | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append predicted bytes, actual bytes and status of each new log row to ``output/reports``.

    If no saved model exists, one is trained on the rows present at first startup. Rows in the model's
    training history are not reported, but seed the state for later rows. ``output/polls`` records the
    number of raw rows each poll added beyond that history, if any. ``settings`` apply to the initial
    fit, and ``thresholds`` default to those saved with the model. A plain log is assigned sequence
    numbers in file order, so its backlog can be processed ``max_files`` at a time.
    """
    if numbered and max_files:
        raise ValueError(
            "The files of a numbered log may interleave, so their batches cannot be limited."
        )
    ensure_live_model(spark, log_path, model_path, numbered, run.poll_seconds, settings)
    saved_model = load_model(spark, model_path)
    thresholds = thresholds or saved_model.thresholds
    reports_table = AppendOnlyTable(spark, f"{output}/reports", LIVE_REPORT_SCHEMA)
    polls_table = AppendOnlyTable(spark, f"{output}/polls", POLLS_SCHEMA)
    state = ClockState(spark, run, partition_seconds)
    next_seq_state = VersionedValue(spark, run.state_path("next_seq"))
    is_unseen = F.col("seq") >= saved_model.next_seq

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_seq = next_seq_state.read(before=batch_id, default=0)
        validated_df = validate_log(
            batch_df if numbered else lines_to_sequenced_log(batch_df, start_seq)
        )
        with cached(
            validated_df.select(
                "seq", "second_of_day", *SERIES_KEY, *COUNTER_COLUMNS, "verdict"
            )
        ) as log_df:
            n_added, next_seq = log_df.agg(
                F.count_if(is_unseen), F.coalesce(F.max("seq") + 1, F.lit(start_seq))
            ).collect()[0]
            with state.advance(
                log_df.where(F.col("verdict") == "ok"), batch_id
            ) as features_df:
                if n_added:
                    reports_table.append(
                        build_live_report(
                            saved_model.model, features_df.where(is_unseen), thresholds
                        ),
                        batch_id,
                    )
                    polls_table.append(
                        create_local_df(spark, [(n_added, next_seq)], POLLS_SCHEMA),
                        batch_id,
                    )
                    _log.info("Reported on %d new log rows", n_added)
        next_seq_state.publish(next_seq, batch_id)

    stream = (
        stream_counter_log(spark, log_path)
        if numbered
        else stream_folder_lines(spark, log_path, max_files)
    )
    return run.each_batch(stream, process_batch)
