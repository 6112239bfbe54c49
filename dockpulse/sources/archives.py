"""Readers for ZIP archives of ride CSV files.

Spark has no ZIP reader, so a Python task decompresses each archive and parses its CSV members into
string columns in bounded batches. Type casting and all further processing happen in Spark.
"""

import codecs
import csv
import io
import zipfile
from collections.abc import Iterator
from itertools import batched, islice, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.parsing import parse_number, parse_text, parse_timestamp
from dockpulse.functions.times import from_epoch_seconds
from dockpulse.sources.headers import target_column, normalise_header
from dockpulse.sources.tables import TRIP_COLUMNS

BATCH_RECORDS = 20_000

_DECODED_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("published_at", pa.timestamp("us")),
        ("record_no", pa.int64()),
        ("records", pa.int64()),
        ("error", pa.string()),
        *((name, pa.string()) for name in TRIP_COLUMNS),
    ]
)
_DECODED_DDL = f"""
    archive_name STRING, published_at TIMESTAMP_NTZ, record_no BIGINT, records BIGINT, error STRING,
    {", ".join(f"{name} STRING" for name in TRIP_COLUMNS)}"""

_HEADERS_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member_no", pa.int32()),
        ("column_no", pa.int32()),
        ("header", pa.string()),
        ("target", pa.string()),
        ("filled", pa.int64()),
    ]
)
_HEADERS_DDL = """
    archive_name STRING, member_no INT, column_no INT, header STRING, target STRING,
    filled BIGINT"""

_MEMBER_BLOCK_BYTES = 2**21


class UnreadableArchiveError(Exception):
    """Raised when an archive is truncated, corrupt or not a ZIP file."""


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ZIP files in a folder with the schema of the ``trip_archives`` table.

    With many small archives, lower ``spark.sql.files.openCostInBytes`` to reduce the task count.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(folder)
    )
    return files.select(
        F.substring_index("path", "/", -1).alias("archive_name"),
        from_epoch_seconds(F.unix_seconds("modificationTime")).alias("published_at"),
        "content",
    )


def decode_archives(archives: DataFrame) -> DataFrame:
    """Decode each archive once into typed records followed by one status row.

    Split the result with ``archive_records`` and ``get_archive_results``.
    """
    parsers = {
        "STRING": parse_text,
        "DOUBLE": parse_number,
        "TIMESTAMP_NTZ": parse_timestamp,
    }
    typed_columns = {
        name: parsers[data_type](name) for name, data_type in TRIP_COLUMNS.items()
    }
    projected = archives.select("archive_name", "published_at", "content")
    return projected.mapInArrow(_decode_batches, _DECODED_DDL).withColumns(
        typed_columns
    )


def archive_records(decoded: DataFrame) -> DataFrame:
    """Return the decoded ride records, numbered sequentially within each archive."""
    return decoded.filter("record_no IS NOT NULL").drop("records", "error")


def get_archive_results(decoded: DataFrame) -> DataFrame:
    """Return each archive's ``records`` count and, if it was unreadable, its ``error``."""
    return decoded.filter("record_no IS NULL").select(
        "archive_name", "records", "error"
    )


def read_archive_headers(archives: DataFrame) -> DataFrame:
    """Return each CSV member's headers with their target columns and non-empty value counts."""
    return archives.select("archive_name", "content").mapInArrow(
        _header_batches, _HEADERS_DDL
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode archives, combining small blocks to reduce per-batch JVM transfer overhead."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for name, published_at, content in zip(*batch.columns):
            for num_rows, arrays in _decode_archive(content.as_py()):
                arrays |= {"archive_name": pa.repeat(name, num_rows)}
                arrays |= {"published_at": pa.repeat(published_at, num_rows)}
                columns = [
                    arrays.get(field.name) or pa.nulls(num_rows, field.type)
                    for field in _DECODED_SCHEMA
                ]
                buffer.append(pa.record_batch(columns, _DECODED_SCHEMA))
                buffered_rows += num_rows
                if buffered_rows >= BATCH_RECORDS:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_archive(content: bytes) -> Iterator[tuple[int, dict[str, pa.Array]]]:
    """Yield each block of rows as its row count and its populated columns by name."""
    try:
        archive, members = _open_archive(content)
    except UnreadableArchiveError as error:
        yield 1, {"records": pa.array([0]), "error": pa.array([str(error)])}
        return
    record_count = 0
    for member, encoding in members:
        targets = list(
            map(target_column, next(_iter_csv_records(archive, member, encoding), ()))
        )
        for block in _iter_csv_blocks(archive, member, encoding, len(targets)):
            num_rows, arrays = len(block[0]), {}
            for target, values in zip(targets, block):
                if target in arrays:
                    arrays[target] = pc.coalesce(arrays[target], values)
                elif target in TRIP_COLUMNS:
                    arrays[target] = values
            yield num_rows, arrays | {
                "record_no": pa.array(np.arange(num_rows) + record_count + 1)
            }
            record_count += num_rows
    yield 1, {"records": pa.array([record_count])}


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            dict(zip(_HEADERS_SCHEMA.names, (name.as_py(), *header_info)))
            for name, content in zip(*batch.columns)
            for header_info in _describe_headers(content.as_py())
        ]
        yield pa.RecordBatch.from_pylist(rows, _HEADERS_SCHEMA)


def _describe_headers(content: bytes) -> Iterator[tuple]:
    try:
        archive, members = _open_archive(content)
    except UnreadableArchiveError:
        return
    for member_no, (member, encoding) in enumerate(members, 1):
        headers = next(_iter_csv_records(archive, member, encoding), ())
        non_null_counts = np.zeros(len(headers), np.int64)
        for block in _iter_csv_blocks(archive, member, encoding, len(headers)):
            non_null_counts[: len(block)] += [
                len(values) - values.null_count for values in block
            ]
        for column_no, (header, count) in enumerate(zip(headers, non_null_counts), 1):
            yield member_no, column_no, normalise_header(header), target_column(
                header
            ), count


def _open_archive(
    content: bytes,
) -> tuple[zipfile.ZipFile, list[tuple[zipfile.ZipInfo, str]]]:
    """Open an archive and return it with its CSV members and their encodings.

    Encoding detection reads each member in full and verifies its checksum, so corruption is caught
    before any record is emitted. The underlying exception depends on the compression method.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            info
            for info in archive.infolist()
            if info.filename.lower().endswith(".csv")
        ]
        return archive, [
            (member, _detect_encoding(archive, member)) for member in members
        ]
    except MemoryError:
        raise
    except Exception as error:
        raise UnreadableArchiveError(f"{type(error).__name__}: {error}") from error


def _detect_encoding(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str:
    decoder = codecs.getincrementaldecoder("utf-8")()
    with archive.open(member) as stream:
        try:
            while block := stream.read(2**20):
                decoder.decode(block)
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            while stream.read(2**20):
                pass
            return "latin-1"
    return "utf-8-sig"


def _iter_csv_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, encoding: str, num_columns: int
) -> Iterator[list[pa.Array]]:
    """Yield a member's data rows as columnar blocks, with empty fields as nulls.

    Arrow parses well-formed files. If it fails on a record with the wrong field count or a
    whitespace-only line, parsing resumes with the slower, more permissive ``csv`` module.
    """
    column_names = list(map(str, range(num_columns)))
    rows_read = 0
    if num_columns > 1:
        try:
            with archive.open(member) as stream:
                for block in arrow_csv.open_csv(
                    stream, *_build_arrow_csv_options(column_names, encoding)
                ):
                    if records := block[0 if rows_read else 1 :]:
                        yield records.columns
                    rows_read += len(block)
            return
        except pa.ArrowInvalid:
            pass
    remaining_records = islice(
        _iter_csv_records(archive, member, encoding), max(rows_read, 1), None
    )
    for block in batched(remaining_records, BATCH_RECORDS):
        columns = islice(zip_longest(*block), num_columns)
        yield [
            pa.array([value or None for value in values], pa.string())
            for values in columns
        ]


def _build_arrow_csv_options(column_names: list[str], encoding: str) -> tuple:
    # Arrow strips the byte order mark automatically.
    read_options = {
        "column_names": column_names,
        "encoding": encoding.removesuffix("-sig"),
    }
    convert_options = {
        "column_types": dict.fromkeys(column_names, pa.string()),
        "null_values": [""],
    }
    return (
        arrow_csv.ReadOptions(
            use_threads=False, block_size=_MEMBER_BLOCK_BYTES, **read_options
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(strings_can_be_null=True, **convert_options),
    )


def _iter_csv_records(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, encoding: str
) -> Iterator[list[str]]:
    """Yield a member's header and records, skipping blank lines."""
    csv.field_size_limit(2**31 - 1)
    with io.TextIOWrapper(archive.open(member), encoding, newline="") as stream:
        for record in csv.reader(stream):
            if len(record) > 1 or (record and not record[0].isspace()):
                yield record
