"""Executor-side reader and writer for the ``.warc.zst`` file format.

A file starts with a skippable frame that holds a Zstandard dictionary. Each WARC record is compressed as a separate
frame, so a single record can be read given only its offset and the dictionary.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import zstandard
from pyarrow.fs import FileSystem

DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_MIN_TRAINING_SAMPLES = 16


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary on ``records``, repeating them if there are too few for the trainer."""
    samples = list(records) * -(-_MIN_TRAINING_SAMPLES // len(records))
    return zstandard.train_dictionary(max_bytes, samples, k=200, d=8).as_bytes()


def write_warc_files(
    records: Iterator[bytes], folder: str, dictionary: bytes, level: int, max_bytes: int
) -> Iterator[dict[str, str | int]]:
    """Write ``records`` to new files of about ``max_bytes``, yielding a manifest entry for each completed file.

    Each file is written to a temporary path and then renamed to its random final name, so task attempts never collide
    and readers never see a partial file.
    """
    fs, root = FileSystem.from_uri(folder)
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )
    for first_record in records:
        file_name = f"{uuid.uuid4().hex}.warc.zst"
        n_records = 0
        with fs.open_output_stream(
            f"{root}/_{file_name}.open", compression=None, buffer_size=1 << 20
        ) as out:
            n_bytes = out.write(
                struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(dictionary))
                + dictionary
            )
            for record in chain([first_record], records):
                n_bytes += out.write(compressor.compress(record))
                n_records += 1
                if n_bytes >= max_bytes:
                    break
        fs.move(f"{root}/_{file_name}.open", f"{root}/{file_name}")
        yield {"file_name": file_name, "n_records": n_records, "n_bytes": n_bytes}


def read_warc_file(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record, holding one record in memory at a time."""
    fs, file_path = FileSystem.from_uri(path)
    with fs.open_input_stream(file_path, compression=None) as raw:
        magic, dictionary_size = struct.unpack(
            _FRAME_HEADER, raw.read(struct.calcsize(_FRAME_HEADER))
        )
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{path} does not start with a dictionary frame.")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(raw.read(dictionary_size))
        )
        stream = io.BufferedReader(
            decompressor.stream_reader(raw, read_across_frames=True), 1 << 16
        )
        while version := stream.readline():
            fields = {}
            while line := stream.readline().removesuffix(b"\r\n"):
                field, _, fields[field] = line.decode().partition(": ")
            block = stream.read(int(fields["Content-Length"]))
            if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"{path} holds a damaged record.")
            yield fields, block
