"""Tests for WARC archives: byte-level checks with the Zstandard library and write/read round trips."""

from __future__ import annotations

import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
import zstandard

from portpulse.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from portpulse.llm.warc import read_archive, write_archive
from portpulse.llm.warc_files import read_warc_file
from portpulse.sources.local import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BOILERPLATE = generate_text(0, 300)


def make_page(seed: int) -> str:
    return f"<html><nav>{BOILERPLATE}</nav><p>{generate_text(seed, 30)}</p></html>"


def read_zstd_frames(path: Path) -> tuple[zstandard.ZstdCompressionDict, list[bytes]]:
    data = path.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    remaining = data[8 + size :]
    frames = []
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        decompressor.decompress(remaining)
        frames.append(remaining[: len(remaining) - len(decompressor.unused_data)])
        remaining = decompressor.unused_data
    return dictionary, frames


def test_each_record_is_a_separate_frame_compressed_with_embedded_dictionary(
    spark, tmp_path
):
    pages_df = create_local_df(
        spark,
        [(i, f"http://example.org/{i}", make_page(i)) for i in range(200)],
        PAGES_SCHEMA,
    ).coalesce(1)
    write_archive(
        pages_df,
        str(tmp_path),
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
        sample_records=50,
    )
    (file,) = tmp_path.glob("files/*")
    dictionary, frames = read_zstd_frames(file)
    records = [
        zstandard.ZstdDecompressor(dictionary).decompress(frame) for frame in frames
    ]
    assert (
        {zstandard.get_frame_parameters(frame).dict_id for frame in frames}
        == {dictionary.dict_id()}
        != {0}
    )
    assert 2 * sum(map(len, frames)) < sum(
        len(zstandard.compress(record)) for record in records
    )
    assert len(records) == 200
    for i, record in enumerate(records):
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            and b"WARC-Date: 2024-05-06T00:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % len(block)) and block.endswith(
            b"\r\n\r\n" + make_page(i).encode()
        )


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    rows = [
        (i, None, html)
        for i, html in enumerate([*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n"])
    ]
    rows += [(50, "http://example.org/a b\r\nWARC-Type: x", make_page(1))] * 2 + [
        (None, "", make_page(1)),
        (51, "é", make_page(1)),
    ]
    write_archive(
        with_clashing_columns(create_local_df(spark, rows, PAGES_SCHEMA)),
        str(tmp_path),
        max_file_bytes=1,
    )
    records = read_archive(spark, str(tmp_path)).collect()
    payloads = {record.record_id: record.payload for record in records}
    restored = Counter(
        (record.page_id, bytes(payloads[record.refers_to or record.record_id]))
        for record in records
    )
    assert restored == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert {
        record.page_id for record in records if record.record_type == "revisit"
    } == {None, 51}
    assert {record.url for record in records} == {
        "about:blank",
        "é",
        "http://example.org/a%20bWARC-Type:%20x",
    }
    assert len(list(tmp_path.glob("files/*.warc.zst"))) == len(rows)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_archives_empty_or_all_null_input(spark, tmp_path, rows):
    write_archive(create_local_df(spark, rows, PAGES_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == len(rows)


def test_ignores_orphan_file_and_detects_truncation(spark, tmp_path):
    write_archive(
        create_local_df(spark, [(1, "u", generate_text(1, 60_000))], PAGES_SCHEMA),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("files/*")
    orphan_file = file.with_name("stray.warc.zst")
    orphan_file.write_bytes(file.read_bytes()[:-100])
    assert read_archive(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError, match="damaged"):
        list(read_warc_file(str(orphan_file)))


def test_revisit_records_match_reference_sql(spark, tmp_path):
    htmls = [make_page(1), make_page(2), "é" * 50, "x" * 99, None, ""]
    rows = [
        (i * 7 % 60, f"http://example.org/{i % 4}", htmls[i % 6]) for i in range(60)
    ] + [(99, None, make_page(3))]
    create_local_df(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
    )
    expected = connection.execute(ARCHIVED_PAGES_SQL).fetchall()
    assert Counter(
        map(tuple, archived_pages(spark, str(tmp_path)).collect())
    ) == Counter(expected)
    assert sum(row[3] == "revisit" for row in expected) == 27
