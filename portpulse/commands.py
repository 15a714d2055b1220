"""CLI commands for the jobs. A command's parameters become its options, and its docstring becomes its help text.

Location options accept any path that Spark can access. A ``log`` is a CSV counter log or a directory
of them; with ``numbered``, each line starts with its ``seq``. Commands that take a ``run`` parameter
are streaming jobs and resume from their checkpoint.
"""

from __future__ import annotations

import time
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from portpulse import schemas
from portpulse.functions.load import DEFAULT_THRESHOLDS, Thresholds
from portpulse.jobs import features as feature_jobs
from portpulse.jobs import ingest, polling, releases, training, upkeep
from portpulse.models.comparison import build_default_estimators
from portpulse.models.linear import fit_linear
from portpulse.models.svr import DEFAULT_SETTINGS, SvrSettings, fit_svr
from portpulse.models.trees import MAX_DEPTH, fit_forest, fit_tree
from portpulse.operators.rates import build_feature_table, build_sample_series
from portpulse.operators.upkeep import compact_samples
from portpulse.plans.catalog import named_queries
from portpulse.sources.log_files import read_folder_lines, stream_folder_lines
from portpulse.sources.stored import VersionedTable, read_table
from portpulse.streaming import collector, ports
from portpulse.streaming import monitor as live
from portpulse.streaming import replies as reply_jobs
from portpulse.streaming.runner import Run, await_all, stream_parquet

# Streaming jobs with a single source and sink, each paired with its source schema.
_STREAMS = {
    "features": (ports.stream_features, schemas.PORT_STATS_SCHEMA),
    "alerts": (ports.stream_alerts, schemas.PORT_STATS_SCHEMA),
    "board": (ports.stream_port_board, schemas.PORT_STATS_SCHEMA),
    "windows": (ports.stream_window_traffic, schemas.PORT_STATS_SCHEMA),
    "refit": (ports.stream_refit, schemas.PORT_STATS_SCHEMA),
    "registry": (collector.track_registry, schemas.SWITCH_EVENTS_SCHEMA),
    "stretches": (reply_jobs.stream_stretches, schemas.PORT_REPLIES_SCHEMA),
}
_ORDER_INDEPENDENT_STREAMS = ("board", "stretches")


def _load_dated_features(spark: SparkSession, samples: str) -> DataFrame:
    return build_feature_table(build_sample_series(read_table(spark, samples)))


def collect(
    spark: SparkSession, replies: str, events: str, log: str, registry: str, run: Run
) -> None:
    """Append incoming switch replies to the CSV log and maintain the registry of connected switches."""
    reply_stream = stream_parquet(spark, replies, schemas.PORT_REPLIES_SCHEMA)
    event_stream = stream_parquet(spark, events, schemas.SWITCH_EVENTS_SCHEMA)
    await_all(collector.collect(reply_stream, event_stream, log, registry, run))


def train(
    spark: SparkSession,
    log: str,
    results: str,
    numbered: bool = False,
    settings: SvrSettings = DEFAULT_SETTINGS,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Fit and compare the four regressors on a log, and save the comparison as one CSV file."""
    estimators = build_default_estimators(settings, max_depth)
    return training.train_and_compare(
        ingest.read_sequenced_log(spark, log, numbered), results, estimators
    )


def fit(
    spark: SparkSession,
    log: str,
    model: str,
    estimator: Literal["svr", "linear", "tree", "forest"] = "svr",
    numbered: bool = False,
    settings: SvrSettings = DEFAULT_SETTINGS,
    max_depth: int = MAX_DEPTH,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Fit one regressor on a whole log, and save it for the monitor."""
    estimators = {
        "svr": partial(fit_svr, settings=settings),
        "linear": fit_linear,
        "tree": partial(fit_tree, max_depth=max_depth),
        "forest": partial(fit_forest, max_depth=max_depth),
    }
    log_df = ingest.read_active_log(spark, log, numbered)
    return training.fit_live_model(log_df, model, estimators[estimator], thresholds)


def tune(spark: SparkSession, samples: str, model: str) -> DataFrame:
    """Tune cost, epsilon and gamma on timestamped samples, and save the SVR model with the best hyperparameters."""
    return releases.tune_and_save(_load_dated_features(spark, samples), model)


def promote(
    spark: SparkSession,
    samples: str,
    release: str,
    settings: SvrSettings | None = None,
    max_depth: int | None = None,
    tuned_model: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate SVR, tree or previously tuned hyperparameters against the default model, and release the winner."""
    challengers = {"svr": settings} if settings else {}
    if max_depth is not None:
        challengers["tree"] = releases.TreeSettings(max_depth)
    if tuned_model:
        challengers["tuned"] = releases.saved_settings(spark, tuned_model)
    return releases.promote(
        _load_dated_features(spark, samples), release, challengers, thresholds
    )


def monitor(
    spark: SparkSession,
    log: str,
    model: str,
    output: str,
    run: Run,
    numbered: bool = False,
    settings: SvrSettings = DEFAULT_SETTINGS,
    thresholds: Thresholds | None = None,
    max_files: int | None = None,
) -> None:
    """Report predicted bytes, actual bytes and status for the rows of log files as they arrive in a directory."""
    options = {"settings": settings, "thresholds": thresholds, "max_files": max_files}
    await_all(live.monitor(spark, log, model, output, run, numbered, **options))


def watch(
    spark: SparkSession,
    log: str,
    model: str,
    output: str,
    poll_seconds: float = schemas.POLL_SECONDS,
    once: bool = False,
    numbered: bool = False,
    settings: SvrSettings = DEFAULT_SETTINGS,
    thresholds: Thresholds | None = None,
) -> None:
    """Like monitor, but for a single log file that is being appended to. Every poll reads the whole file."""
    training.ensure_live_model(
        spark, log, model, numbered, None if once else poll_seconds, settings
    )
    while True:
        reports = polling.poll_reports(
            ingest.read_active_log(spark, log, numbered), model, output, thresholds
        )
        if not reports.isEmpty():
            reports.show()
        if once:
            return
        time.sleep(poll_seconds)


def status(spark: SparkSession, replies: str, log: str) -> DataFrame:
    """Write stored replies to a CSV log, then count each port's statuses from that log."""
    return feature_jobs.log_replies_and_summarize_status(
        read_table(spark, replies), log
    )


def features(
    spark: SparkSession, log: str, output: str, numbered: bool = False
) -> DataFrame:
    """Build the feature table from a log, overwriting the existing table."""
    return feature_jobs.publish_log_features(
        ingest.read_sequenced_log(spark, log, numbered), output
    )


def validate(
    spark: SparkSession, log: str, output: str, quarantine: str, numbered: bool = False
) -> DataFrame:
    """Write a log's valid rows to a typed table, quarantine its invalid rows, and count rows per verdict."""
    return (
        ingest.publish_and_quarantine_log(
            ingest.read_sequenced_log(spark, log, numbered), output, quarantine
        )
        .groupBy("verdict")
        .count()
    )


def import_logs(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Incrementally import new log files into a table of timestamped samples."""
    return ingest.import_log_files(read_folder_lines(spark, log), output)


def load_replies(spark: SparkSession, replies: str, output: str) -> DataFrame:
    """Incrementally load new replies into a table with one row per port reading."""
    return ingest.append_new_readings(read_table(spark, replies), output)


def compact(
    spark: SparkSession,
    samples: str,
    output: str,
    keep_days: int | None = None,
    reclaim: bool = False,
) -> DataFrame:
    """Deduplicate samples to one row per port and poll; optionally expire old partitions and reclaim their space."""
    compacted = compact_samples(read_table(spark, samples))
    if keep_days is None:
        return upkeep.write_partitioned_by_date(compacted, output)
    return upkeep.write_and_expire_samples(compacted, output, keep_days, reclaim)


def merge_replies(
    spark: SparkSession, replies: str, samples: str, output: str
) -> DataFrame:
    """Upsert replies into the poll table, initialized from the samples on the first run; count rows per action."""
    if VersionedTable(spark, output).latest_version() is None:
        upkeep.write_latest_poll_samples(read_table(spark, samples), output)
    return (
        upkeep.merge_replies(read_table(spark, replies), output)
        .groupBy("action")
        .count()
    )


def refresh_rates(spark: SparkSession, samples: str, output: str) -> DataFrame:
    """Build the rate table from timestamped samples, or update it with new and late samples and list the changes."""
    job = (
        upkeep.store_rates
        if VersionedTable(spark, output).latest_version() is None
        else upkeep.refresh_rates
    )
    return job(read_table(spark, samples), output)


def index_rates(spark: SparkSession, samples: str, output: str) -> DataFrame:
    """Write the rates of timestamped samples sorted by switch, port and time, with a global sequential index."""
    return feature_jobs.publish_indexed_rates(read_table(spark, samples), output)


def poll_features(spark: SparkSession, samples: str, output: str) -> DataFrame:
    """Append feature rows for the timestamped samples that arrived since the last poll."""
    return polling.poll_features(read_table(spark, samples), output)


def expire(spark: SparkSession, table: str, keep_days: int = 2) -> DataFrame:
    """Trim a table from compact or merge-replies to its last dates, without losing a rate on them."""
    return upkeep.expire_samples(spark, table, keep_days)


def score(spark: SparkSession, samples: str, model: str, output: str) -> DataFrame:
    """Score all timestamped samples with a saved model and write the status report."""
    return training.publish_status_report(
        _load_dated_features(spark, samples), model, output
    )


def stream(
    spark: SparkSession,
    job: Literal[*_STREAMS],
    source: str,
    output: str,
    run: Run,
    max_files: int | None = None,
) -> None:
    """Run a streaming job on Parquet files: events for registry, replies for stretches, else timestamped samples."""
    if max_files and job not in _ORDER_INDEPENDENT_STREAMS:
        raise ValueError(
            f"Only {' and '.join(_ORDER_INDEPENDENT_STREAMS)} take rows in any order, as limited batches require."
        )
    start_stream, schema = _STREAMS[job]
    await_all(
        start_stream(stream_parquet(spark, source, schema, max_files), output, run)
    )


def stream_status(
    spark: SparkSession, samples: str, model: str, output: str, run: Run
) -> None:
    """Score and label a stream of timestamped samples with a saved model."""
    await_all(
        ports.stream_status(
            stream_parquet(spark, samples, schemas.PORT_STATS_SCHEMA),
            output,
            run,
            model,
        )
    )


def stream_first_replies(
    spark: SparkSession,
    events: str,
    replies: str,
    output: str,
    run: Run,
    max_files: int | None = None,
) -> None:
    """Continuously match each connection event to its switch's first reply."""
    event_stream = stream_parquet(
        spark, events, schemas.SWITCH_EVENTS_SCHEMA, max_files
    )
    reply_stream = stream_parquet(
        spark, replies, schemas.PORT_REPLIES_SCHEMA, max_files
    )
    await_all(reply_jobs.stream_first_replies(event_stream, reply_stream, output, run))


def stream_arrivals(
    spark: SparkSession, log: str, output: str, run: Run, max_files: int | None = None
) -> None:
    """Record the raw row count of each log file as it arrives."""
    await_all(
        collector.count_arrivals(
            stream_folder_lines(spark, log, max_files), output, run
        )
    )


def query(spark: SparkSession, name: Literal[*named_queries()], data: str) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return named_queries()[name].run(spark, data)


def show(spark: SparkSession, table: str) -> DataFrame:
    """Show a job's output table."""
    return read_table(spark, table)


def export(spark: SparkSession, table: str, output: str) -> None:
    """Export a table's current snapshot to a new directory of rebalanced, plain Parquet files for other tools."""
    read_table(spark, table).hint("rebalance").write.parquet(output)


def unused_folders(spark: SparkSession, table: str, no_stream: bool = False) -> None:
    """List folders that are safe to delete while no job writes to a table; more qualify if no stream ever does."""
    for folder in VersionedTable(spark, table).unused_folders(
        keep_previous=not no_stream
    ):
        print(folder)


COMMANDS = (
    collect,
    train,
    fit,
    tune,
    promote,
    monitor,
    watch,
    status,
    features,
    validate,
    import_logs,
    load_replies,
    compact,
    merge_replies,
    refresh_rates,
    index_rates,
    poll_features,
    expire,
    score,
    stream,
    stream_status,
    stream_first_replies,
    stream_arrivals,
    query,
    show,
    export,
    unused_folders,
)
