"""End-to-end tests for the CLI commands, chained as an operator would run them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portpulse.cli import main
from portpulse.operators.cleaning import coerce_numeric
from portpulse.plans.streams import COLLECT_COUNTER_LOG_SQL, STREAM_PORT_BOARD_SQL
from portpulse.plans.switches import ACTIVE_SWITCHES_SQL
from portpulse.schemas import LOG_HEADER
from portpulse.sources import tables
from portpulse.sources.csv_log import PLAIN, read_counter_log
from portpulse.sources.stored import read_table
from tests.compare import assert_same_table, sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def portpulse(command, *flags, **options):
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def make_log_lines(seconds):
    """Return CSV log lines for one port whose load increases by two million bytes per poll."""
    return "".join(
        f"10:00:{second:02},1,1,{second**2 * 10**6},{second**2}\r\n"
        for second in seconds
    )


def test_monitor_tails_log_written_by_collector(spark, data_dir, tmp_path):
    replies_df = tables.port_replies(spark, data_dir)
    log_dir = tmp_path / "log"
    output_dir = tmp_path / "output"
    is_early = F.col("reply_id") <= replies_df.agg(F.median("reply_id")).first()[0]
    tables.switch_events(spark, data_dir).write.parquet(f"{tmp_path}/events")
    paths = {
        name: tmp_path / name
        for name in ("replies", "events", "log", "registry", "checkpoint")
    }
    row_counts = []
    for batch_df in (replies_df.where(is_early), replies_df.where(~is_early)):
        batch_df.write.mode("append").parquet(f"{tmp_path}/replies")
        portpulse("collect", "--once", **paths)
        portpulse(
            "monitor",
            "--once",
            log=log_dir,
            model=tmp_path / "model.json",
            output=output_dir,
            checkpoint=tmp_path / "c",
        )
        row_counts.append(read_counter_log(spark, str(log_dir), PLAIN).count())

    logged_df = coerce_numeric(read_counter_log(spark, str(log_dir), PLAIN))
    assert_same_table(logged_df, run_sql(data_dir, COLLECT_COUNTER_LOG_SQL))
    assert {file.read_text().splitlines()[0] for file in log_dir.glob("*.csv")} == {
        LOG_HEADER
    }
    assert_same_table(
        read_table(spark, f"{tmp_path}/registry"),
        run_sql(data_dir, ACTIVE_SWITCHES_SQL).select([0]),
    )
    assert sorted_rows(read_table(spark, f"{output_dir}/polls")) == [
        (row_counts[1] - row_counts[0], row_counts[1])
    ]
    reported_seqs = [
        seq for (seq,) in sorted_rows(read_table(spark, f"{output_dir}/reports"), "seq")
    ]
    assert row_counts[0] <= reported_seqs[0] < reported_seqs[-1] < row_counts[1]
    assert len(set(reported_seqs)) == len(reported_seqs)


def test_watch_reports_lines_appended_to_single_file(spark, tmp_path):
    log_path = tmp_path / "counters.csv"
    model_path = tmp_path / "model.json"
    output_dir = tmp_path / "reports"
    log_path.write_text(f"{LOG_HEADER}\r\n{make_log_lines(range(24))}")
    portpulse("fit", log=log_path, model=model_path, estimator="linear")
    for seconds in ([], [24], [25, 26]):
        with log_path.open("a") as file:
            file.write(make_log_lines(seconds))
        portpulse("watch", "--once", log=log_path, model=model_path, output=output_dir)
    reports_df = read_table(spark, str(output_dir))
    expected = [
        (24, 47_000_000, "High"),
        (25, 49_000_000, "High"),
        (26, 51_000_000, "Congested"),
    ]
    assert sorted_rows(reports_df, "seq", "actual", "status") == expected
    assert all(
        row.predicted == pytest.approx(row.actual, rel=0.02)
        for row in reports_df.collect()
    )


@pytest.mark.parametrize("flags", [(), ("--numbered",)])
def test_jobs_tolerate_line_with_21_000_fields(spark, tmp_path, flags):
    lines = [
        *make_log_lines(range(5)).splitlines(),
        "x," * 21_000,
        *make_log_lines([5]).splitlines(),
    ]
    (log_dir := tmp_path / "log").mkdir()
    (log_dir / "counters.csv").write_text(
        "".join(f"{seq}," * len(flags) + f"{line}\n" for seq, line in enumerate(lines))
    )
    portpulse("features", *flags, log=log_dir, output=tmp_path / "features")
    assert sorted_rows(read_table(spark, f"{tmp_path}/features"), "seq") == [
        (2,),
        (3,),
        (4,),
        (6,),
    ]
    portpulse(
        "monitor",
        "--once",
        *flags,
        **{key: tmp_path / key for key in ("log", "model", "output", "checkpoint")},
    )


def test_merge_expire_and_export_commands(spark, odd_dir, tmp_path, capsys):
    samples_path = f"{odd_dir}/port_stats.parquet"
    replies_path = f"{odd_dir}/port_replies.parquet"
    polls_path = tmp_path / "polls"
    portpulse(
        "merge-replies", replies=replies_path, samples=samples_path, output=polls_path
    )
    assert "inserted" in capsys.readouterr().out
    merged_count = read_table(spark, str(polls_path)).count()
    portpulse("expire", table=polls_path, keep_days=1)
    portpulse("export", table=polls_path, output=tmp_path / "plain")
    assert (
        0
        < spark.read.parquet(f"{tmp_path}/plain").count()
        == read_table(spark, str(polls_path)).count()
        < merged_count
    )


@pytest.fixture(scope="module")
def places(spark, odd_dir, tmp_path_factory):
    """Write one input of each type and return the paths, keyed by CLI option name."""
    input_dir = tmp_path_factory.mktemp("inputs")
    readers = {
        "samples": tables.port_stats,
        "replies": tables.port_replies,
        "events": tables.switch_events,
    }
    for name, reader in readers.items():
        reader(spark, odd_dir).write.parquet(str(input_dir / name))
    (input_dir / "log").mkdir()
    (input_dir / "log" / "counters.csv").write_text(make_log_lines(range(9)))
    portpulse(
        "fit", log=input_dir / "log", model=input_dir / "model", estimator="linear"
    )
    return {name: input_dir / name for name in (*readers, "log", "model")}


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("features --log={log} --output={out}/a", "a"),
        ("validate --log={log} --output={out}/a --quarantine={out}/b", "a"),
        ("import-logs --log={log} --output={out}", "samples"),
        ("status --replies={replies} --log={out}/log --save={out}/a", "a"),
        ("load-replies --replies={replies} --output={out}/a", "a"),
        ("compact --samples={samples} --output={out}/a", "a"),
        ("refresh-rates --samples={samples} --output={out}/a", "a"),
        ("index-rates --samples={samples} --output={out}/a", "a"),
        ("poll-features --samples={samples} --output={out}/a", "a"),
        ("score --samples={samples} --model={model} --output={out}/a", "a"),
        (
            "stream-status --samples={samples} --model={model} --output={out}/a --checkpoint={out}/b --once",
            "a",
        ),
        (
            "stream-first-replies --events={events} --replies={replies} --output={out}/a --checkpoint={out} --once",
            "a",
        ),
        (
            "stream-arrivals --log={log} --output={out}/a --checkpoint={out}/b --once",
            "a",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_table_readable_by_show(
    spark, places, tmp_path, capsys, line, written
):
    main([arg.format(**places, out=tmp_path) for arg in line.split()])
    output_df = read_table(spark, str(tmp_path / written))
    assert not output_df.isEmpty()
    capsys.readouterr()
    portpulse("unused-folders", table=tmp_path / written)
    assert capsys.readouterr().out == ""
    portpulse("show", table=tmp_path / written)
    assert output_df.columns[-1] in capsys.readouterr().out


def test_named_streaming_job_processes_backlog_in_bounded_batches(
    spark, odd_dir, tmp_path
):
    tables.port_stats(spark, odd_dir).repartition(4).write.parquet(f"{tmp_path}/source")
    paths = {name: tmp_path / name for name in ("source", "output", "checkpoint")}
    with pytest.raises(ValueError, match="any order"):
        portpulse("stream", "--once", job="features", max_files=2, **paths)
    portpulse("stream", "--once", job="board", max_files=2, **paths)
    assert len(list(tmp_path.glob("output/versions/*.json"))) == 2
    assert_same_table(
        read_table(spark, f"{tmp_path}/output"), run_sql(odd_dir, STREAM_PORT_BOARD_SQL)
    )


def test_saves_named_query_result(spark, data_dir, tmp_path):
    portpulse("query", name="active_switches", data=data_dir, save=tmp_path / "result")
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/result"), run_sql(data_dir, ACTIVE_SWITCHES_SQL)
    )


@pytest.mark.parametrize(
    ("samples", "missing"), [(2, "training"), (3, "(training|test)")]
)
def test_train_exits_with_error_message_when_log_is_too_short(
    tmp_path, samples, missing
):
    (tmp_path / "short.csv").write_text(make_log_lines(range(samples)))
    with pytest.raises(SystemExit, match=f"No {missing} rows remain"):
        portpulse("train", log=tmp_path / "short.csv", results=tmp_path / "results.csv")
    assert not (tmp_path / "results.csv").exists()
