"""Test that upserting replies shuffles only the stored rows they can affect and preserves all other rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from portpulse.jobs import upkeep
from portpulse.operators import upkeep as operators
from portpulse.schemas import MANAGEMENT_PORT, PORT_REPLIES_SCHEMA, PORT_STATS_SCHEMA
from portpulse.sources.stored import read_table
from tests.compare import sorted_rows
from tests.running import settings

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64"
}
MINUTES_PER_DAY = 24 * 60


def ts_at(minute):
    return datetime(2024, 5, 1) + timedelta(minutes=minute)


POLLS = [
    (switch, 1, ts_at(minute), minute, minute)
    for switch in (1, 2, 3)
    for minute in (*range(100), MINUTES_PER_DAY)
]


@pytest.fixture
def path(spark, tmp_path):
    samples = [
        (seq, ts, switch, port, rx, tx)
        for seq, (switch, port, ts, rx, tx) in enumerate(POLLS)
    ]
    upkeep.write_latest_poll_samples(
        spark.createDataFrame(samples, PORT_STATS_SCHEMA), str(tmp_path)
    )
    return str(tmp_path)


def test_joins_only_polls_within_reply_time_range_per_switch(spark, path, monkeypatch):
    joined_rows = []

    def spy_merge_readings(stored, incoming):
        joined_rows.extend(sorted_rows(stored, "datapath", "ts"))
        return operators.merge_readings(stored, incoming)

    monkeypatch.setattr(upkeep, "merge_readings", spy_merge_readings)
    replies = [
        (1, ts_at(97), 1, [(1, 0, 0)]),
        (2, ts_at(99), 1, [(1, 0, 0)]),
        (3, ts_at(5), 2, [(1, 0, 0)]),
    ]
    assert upkeep.merge_replies(
        spark.createDataFrame(replies, PORT_REPLIES_SCHEMA), path
    ).count() == len(POLLS)
    assert joined_rows == [
        (1, ts_at(97)),
        (1, ts_at(98)),
        (1, ts_at(99)),
        (2, ts_at(5)),
    ]


def test_unaffected_polls_are_rewritten_without_shuffle(spark, path):
    original_files = read_table(spark, path).inputFiles()
    with settings(
        spark,
        {
            **MANY_PARTITIONS_CONF,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        },
    ):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
        ):
            upkeep.merge_replies(
                spark.createDataFrame(
                    [(1, ts_at(99), 1, [(1, 0, 0)])], PORT_REPLIES_SCHEMA
                ),
                path,
            )
    assert len(read_table(spark, path).inputFiles()) <= len(original_files) + 1
    assert read_table(spark, path).count() == len(POLLS)


@pytest.mark.parametrize("buckets", [1, 65_536])
@pytest.mark.parametrize(
    "values", [{}, MANY_PARTITIONS_CONF], ids=["few tasks", "many tasks"]
)
def test_merge_of_duplicate_and_incomplete_replies_is_independent_of_bucketing(
    spark, path, monkeypatch, buckets, values
):
    monkeypatch.setattr(operators, "_SPAN_BUCKETS", buckets, raising=False)
    # The malformed replies are synthetic test data.
    replies = [
        *2 * [(1, ts_at(97), 1, [(1, 97, 97)])],
        (
            3,
            ts_at(99),
            1,
            [
                (1, 9, 9),
                (1, 7, 8),
                (1, None, 1),
                None,
                (None, 1, 1),
                (MANAGEMENT_PORT, 1, 1),
            ],
        ),
        (2, ts_at(99), 1, [(1, 500, 500)]),
        (4, ts_at(-1), 4, [(2, 1, 2)]),
        (5, ts_at(3), 2, []),
        (6, ts_at(4), 2, None),
        (7, None, 2, [(1, 1, 1)]),
        (8, ts_at(5), None, [(1, 1, 1)]),
        (None, ts_at(6), 2, [(1, 1, 1)]),
    ]
    expected = {poll[:3]: (*poll[3:], "kept") for poll in POLLS} | {
        (1, 1, ts_at(97)): (97, 97, "confirmed"),
        (1, 1, ts_at(99)): (7, 8, "updated"),
        (4, 2, ts_at(-1)): (1, 2, "inserted"),
    }
    with settings(spark, values):
        merged = sorted_rows(
            upkeep.merge_replies(
                spark.createDataFrame(replies, PORT_REPLIES_SCHEMA), path
            )
        )
    assert merged == sorted((*key, *value) for key, value in expected.items())
    assert sorted_rows(read_table(spark, path)) == [row[:-1] for row in merged]


@pytest.mark.parametrize(
    "replies", [[], [(1, ts_at(1), 1, [(1, 1, 1)])]], ids=["no replies", "one reply"]
)
def test_preserves_stored_rows_with_null_or_duplicate_keys(spark, tmp_path, replies):
    rows = [
        (None, 1, ts_at(1), 1, 1),
        (1, None, ts_at(1), 1, 1),
        *2 * [(1, 1, ts_at(1), 1, 1), (1, 1, ts_at(2), None, 2)],
    ]
    schema = "datapath BIGINT, port BIGINT, ts TIMESTAMP_NTZ, rx_bytes BIGINT, tx_bytes BIGINT"
    stored = sorted_rows(
        upkeep.write_partitioned_by_date(
            spark.createDataFrame(rows, schema), str(tmp_path)
        )
    )
    merged = upkeep.merge_replies(
        spark.createDataFrame(replies, PORT_REPLIES_SCHEMA), str(tmp_path)
    )
    assert (
        sorted_rows(merged.drop("action"))
        == sorted_rows(read_table(spark, str(tmp_path)))
        == stored
    )
    assert merged.where("action = 'confirmed'").count() == 2 * len(replies)
