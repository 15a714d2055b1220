"""Test parsing of numbers, time-of-day strings and log files. All malformed input here is synthetic."""

from __future__ import annotations

import os
import re
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from portpulse.functions.numeric import whole_bytes
from portpulse.functions.parsing import clock_seconds, whole_number
from portpulse.jobs.ingest import read_sequenced_log
from portpulse.models.design import split_train_test
from portpulse.operators.accounting import count_rows_by_stage
from portpulse.operators.cleaning import parse_and_materialize_log
from portpulse.operators.rates import (
    classify_load,
    build_feature_table,
    build_features_since,
    lag_features,
    build_log_series,
    sort_series,
    compute_valid_rates,
)
from portpulse.schemas import LAG_COLUMNS, LOG_HEADER, RATE_COLUMNS
from portpulse.sources import tables
from portpulse.sources.local import create_local_df
from tests.compare import sorted_rows
from tests.running import settings

EXAMPLE_LOG = f"""{LOG_HEADER}
10:00:00,1,1,1000,100
10:00:00,1,4294967294,5,5
10:00:00,2,1,0,0
10:00:05,1,1,2000,300
10:00:05,2,1,0,0
10:00:10,1,1,501999,600
10:00:10,2,1,oops,10
10:00:15,1,1,1001999,1e3
10:00:15,2,1,700.0,70
10:00:20,1,1,50,5
10:00:20,2,1,900,60
10:00:25,1,1,50000049,505
10:00:25,2,1,1000,90
10:00:25,2,1,1000,90
10:00:30,1,1,100000049,1105
10:00:30,2,2,42,42
,2,1,2000,100
"""


def apply_column_function(spark, function, values, data_type="STRING"):
    df = create_local_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(2)
    return dict(df.select("value", function(F.col("value"))).collect())


def test_whole_number_parses_integers_and_returns_null_otherwise(spark):
    valid = {
        **dict.fromkeys(
            [
                "700",
                "700.0",
                " +7e2 ",
                "00700",
                "7000E-1",
                ".7e3",
                "700.",
                "700." + "0" * 60,
            ],
            700,
        ),
        **dict.fromkeys(["0", "-0.0", "0e99999999999"], 0),
        "-1": -1,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    malformed = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "NaN",
        "inf",
        "0x1F",
        "12d",
        "1_000",
        "1 0",
        "\t7",
        "7\n",
        "١٢",
        "--1",
    ]
    non_bigint = [
        "12.5",
        "0.9",
        "7." + "0" * 60 + "1",
        "1e-99999999999",
        "1e99999999999",
        str(2**63),
        "9" * 400,
    ]
    assert apply_column_function(
        spark, whole_number, [*valid, *malformed, *non_bigint]
    ) == valid | dict.fromkeys(malformed + non_bigint)


def test_whole_number_matches_exact_parsing_on_random_input(spark):
    def parse_exact(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        value = Fraction(text)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    rng = Random(0)

    def generate_digits():
        return "".join(
            rng.choices("0000159", k=rng.choice([0, 1, 2, 3, 17, 19, 20, 45]))
        )

    def generate_text():
        exponent = rng.choice(
            ["", "e", f"e{rng.randint(-45, 45)}", f"e+{rng.randint(0, 19)}"]
        )
        return (
            rng.choice(["", "-", " +"])
            + generate_digits()
            + rng.choice(["", "." + generate_digits()])
            + exponent
        )

    texts = {generate_text() for _ in range(20_000)}
    assert apply_column_function(spark, whole_number, texts) == {
        text: parse_exact(text) for text in texts
    }


def test_clock_seconds_parses_time_of_day(spark):
    valid = {"00:00:00": 0, "9:5:7": 32_707, "09:05:07": 32_707, "23:59:59": 86_399}
    invalid = [
        None,
        "",
        "24:00:00",
        "1:60:0",
        "1:0:60",
        "1:2",
        "1:2:3:4",
        "001:2:3",
        " 1:2:3",
        "1:2:3\n",
        "1:2:3.5",
    ]
    assert apply_column_function(
        spark, clock_seconds, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_whole_bytes_rounds_half_to_even(spark):
    expected = {
        0.5: 0,
        1.5: 2,
        2.5: 2,
        -0.5: 0,
        -0.6: -1,
        2.0**63: None,
        float("inf"): None,
    }
    assert apply_column_function(spark, whole_bytes, expected, "DOUBLE") == expected


@pytest.fixture(scope="module")
def worked_log(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("log") / "counters.csv"
    path.write_text(EXAMPLE_LOG)
    return parse_and_materialize_log(read_sequenced_log(spark, str(path)))


def test_features_match_hand_computed_values(worked_log):
    assert sorted_rows(
        classify_load(build_feature_table(build_log_series(worked_log))),
        "seq",
        *RATE_COLUMNS,
        *LAG_COLUMNS,
        "status",
    ) == [
        (5, 499_999, 300, 1_000, 200, "Normal"),
        (7, 500_000, 400, 499_999, 300, "High"),
        (8, 700, 70, 0, 0, "Normal"),  # The interval spans a malformed row.
        (
            11,
            49_999_999,
            500,
            500_000,
            400,
            "High",
        ),  # The rate starts from a counter reset, which the lag skips.
        (
            12,
            100,
            30,
            700,
            70,
            "Normal",
        ),  # Only tx_bytes decreased in the previous interval.
        (13, 0, 0, 100, 30, "Normal"),  # Duplicate samples are retained.
        (14, 50_000_000, 600, 49_999_999, 500, "Congested"),
    ]


def test_stage_row_counts_match_hand_computed_values(worked_log):
    lagged_df = split_train_test(
        lag_features(compute_valid_rates(build_log_series(worked_log))).rows
    )
    counts = dict(count_rows_by_stage(worked_log, lagged_df).collect())
    assert counts.pop("train") + counts.pop("test") == 7
    assert counts == {
        "raw": 17,
        "management": 1,
        "complete": 14,
        "cleaned": 9,
        "features": 7,
    }


def test_incremental_features_use_earlier_rows_for_lags(worked_log):
    assert sorted_rows(
        build_features_since(build_log_series(worked_log), 10), "seq"
    ) == [(11,), (12,), (13,), (14,)]


def test_lines_are_numbered_by_file_mtime_and_name_across_input_splits(spark, tmp_path):
    files = {
        "z.csv": (1, range(3), "\r"),
        "B +1%.csv": (2, range(3, 900), "\r\n"),
        "a.csv": (2, range(900, 905), "\n"),
    }
    for name, (mtime, numbers, line_ending) in files.items():
        lines = [
            LOG_HEADER,
            "",
            *(f'1:2:3,"1,1,{number},0' for number in numbers),
            LOG_HEADER,
        ]
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
        os.utime(tmp_path / name, (mtime, mtime))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_rows = sorted_rows(
            read_sequenced_log(spark, str(tmp_path)), "seq", "rx_bytes"
        )
    assert numbered_rows == [(number, str(number)) for number in range(905)]


def test_sort_series_puts_nulls_last_and_breaks_ties_by_seq(spark, odd_dir):
    result = (
        sort_series(tables.port_stats(spark, odd_dir))
        .select("datapath", "port", "ts", "seq")
        .toArrow()
        .to_pylist()
    )
    assert result == sorted(
        result, key=lambda row: [(value is None, value) for value in row.values()]
    )
