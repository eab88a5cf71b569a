"""Parallel reading of block-gzipped text.

An ordinary gzip file can only be read from its beginning, so Spark gives it to one task.
Genomic tools write block gzip (``bgzip``): a chain of small gzip members, each of which
tells its own size. A task may therefore start at any member. The file is cut into ranges
of bytes; each task looks for the first member in its range and reads on to the end of the
line that the range cuts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

#: Compressed bytes that one task reads.
RANGE_BYTES = 32 << 20
# A member begins with gzip's magic number, deflate, and the flag for extra fields; its only
# extra field is called BC and holds the member's size less one.
_MAGIC, _FIELD, _HEADER = b"\x1f\x8b\x08\x04", b"\x06\x00BC\x02\x00", 18
_LARGEST = 1 << 16
_TEXT_BYTES = 4 << 20


def _open(path: str) -> pa.NativeFile:
    """A file by its URI or local path, for reading at any position."""
    system, own = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    return system.open_input_file(own)


def _member_size(head: bytes) -> int:
    """Size of the member that begins with these bytes, 0 if none does."""
    if len(head) < _HEADER or head[:4] != _MAGIC or head[10:16] != _FIELD:
        return 0
    return int.from_bytes(head[16:18], "little") + 1


def is_block_gzip(path: str) -> bool:
    """Whether a path names one block-gzipped file that tasks can open by themselves.

    False also for folders, patterns and stores that only Spark's own readers know.
    """
    if not path.lower().endswith((".gz", ".bgz")):
        return False
    try:
        with _open(path) as file:
            return _member_size(file.read(_HEADER)) > 0
    except (pa.ArrowInvalid, OSError):
        return False


def _first_member(file: pa.NativeFile, begin: int, end: int) -> int:
    """Where the first member at or after ``begin`` starts; ``end`` if that is not before it.

    Compressed bytes may look like a header by chance, so the member after it is checked too.
    """
    size = file.size()
    file.seek(begin)
    window = file.read(min(end - begin, _LARGEST) + _HEADER)
    at = window.find(_MAGIC)
    while at >= 0 and begin + at < end:
        length = _member_size(window[at:at + _HEADER])
        if length:
            file.seek(begin + at + length)
            if begin + at + length == size or _member_size(file.read(_HEADER)):
                return begin + at
        at = window.find(_MAGIC, at + 1)
    return end


def _members(file: pa.NativeFile, at: int) -> Iterator[tuple[int, bytes]]:
    """Start and text of each member from ``at`` to the end of the file."""
    size = file.size()
    while at < size:
        file.seek(at)
        member = file.read(_LARGEST)
        length = _member_size(member)
        if not length:
            raise ValueError(f"no block of gzip at byte {at}")
        yield at, zlib.decompress(member[_HEADER:length - 8], -15)
        at += length


def _range_text(path: str, begin: int, end: int) -> Iterator[bytes]:
    """Whole lines of a range: those that start after its first line break, and the one it cuts.

    The first range has its first line too.
    """
    with _open(path) as file:
        start = _first_member(file, begin, end)
        if start >= end:
            return
        skipping, held = begin > 0, []
        for at, text in _members(file, start):
            if skipping:
                if at >= end:
                    return
                cut = text.find(b"\n")
                if cut < 0:
                    continue
                skipping, text = False, text[cut + 1:]
            if at >= end:
                cut = text.find(b"\n")
                held.append(text if cut < 0 else text[:cut + 1])
                if cut >= 0:
                    break
                continue
            held.append(text)
            if sum(map(len, held)) >= _TEXT_BYTES:
                whole, _, rest = b"".join(held).rpartition(b"\n")
                if whole:
                    yield whole + b"\n"
                    held = [rest]
        yield b"".join(held)


def read_lines(spark: SparkSession, path: str, range_bytes: int | None = None, skip_first: bool = False) -> DataFrame:
    """The lines of a block-gzipped file as ``value``, read by one task for each range of bytes.

    ``skip_first`` leaves out the first line of the file.
    """
    range_bytes = range_bytes or RANGE_BYTES
    with _open(path) as file:
        size = file.size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                skip = skip_first and number == 0
                for text in _range_text(path, number * range_bytes, min((number + 1) * range_bytes, size)):
                    lines = text.decode().split("\n")
                    lines = [x.removesuffix("\r") for x in (lines if lines[-1] else lines[:-1])][skip:]
                    skip = False
                    yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])

    ranges = -(-size // range_bytes)
    return spark.range(0, ranges, 1, ranges).mapInArrow(run, "value string")
