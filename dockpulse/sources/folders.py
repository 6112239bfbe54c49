"""Reading and writing folders of Parquet or CSV files whose schemas differ between files."""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dockpulse.functions.times import moment
from dockpulse.operators.columns import drop_empty_columns, union_all
from dockpulse.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from dockpulse.sources.storage import Folder

log = logging.getLogger(__name__)

SUPPORTED_EXTENSIONS = (".csv", ".parquet")

# Multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 200_000

type Header = tuple[str, ...]


class LoadedFolder(NamedTuple):
    """The rows loaded from a folder and the paths of any skipped files."""

    rows: DataFrame
    skipped: list[str]


def write_yearly_files(
    df: DataFrame,
    time_column: str,
    folder: str,
    file_format: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write to a new folder partitioned by year, omitting each year's all-null columns.

    Rows with a null ``time_column`` go to year 0. Years with the same schema are written in one
    pass. Each file holds at most ``rows_per_file`` rows.
    """
    if Folder(df.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    df_with_year = df.withColumn("file_year", F.zeroifnull(F.year(time_column)))
    years_by_columns = defaultdict(list)
    for year, *non_null_counts in (
        df_with_year.groupBy("file_year").agg(*map(F.count, df.columns)).collect()
    ):
        columns = tuple(
            name for name, count in zip(df.columns, non_null_counts) if count
        )
        years_by_columns[columns].append(year)
    for columns, years in years_by_columns.items():
        output_df = df_with_year.filter(
            _year_range_predicate(time_column, years)
        ).select(*columns, "file_year")
        writer = output_df.write.options(
            **WRITE_OPTIONS[file_format], maxRecordsPerFile=rows_per_file
        )
        writer.save(folder, file_format, mode="append", partitionBy="file_year")


def load_folder(
    spark: SparkSession,
    folder: str,
    csv_types: Mapping[str, str] | None = None,
    keep_empty_columns: bool = True,
) -> LoadedFolder:
    """Load all files under a folder, or a single file, into one DataFrame with a merged schema.

    The files' common extension determines the reader. CSV columns are strings unless ``csv_types``
    gives a type, and a CSV file with an invalid header or malformed records is skipped entirely.
    Dropping all-null columns requires an extra pass over the files.
    """
    files = _list_files(spark, str(folder))
    extension, *other_extensions = sorted(
        {PurePosixPath(path).suffix.lower() for path in files}
    )
    if other_extensions:
        raise ValueError(
            f"{folder} mixes extensions: {', '.join([extension, *other_extensions])}"
        )
    if extension not in SUPPORTED_EXTENSIONS:
        raise ValueError(f"unsupported extension {extension!r} in {folder}")
    if extension == ".csv":
        df, skipped = _load_csv_files(spark, files, csv_types or {})
    else:
        df = spark.read.parquet(str(folder), recursiveFileLookup=True, mergeSchema=True)
        skipped = []
    return LoadedFolder(df if keep_empty_columns else drop_empty_columns(df), skipped)


def _year_range_predicate(time_column: str, years: list[int]) -> Column:
    """Build a year filter from timestamp ranges so that the scan can skip other years' files."""
    timestamp = F.col(time_column)
    year_predicates = (
        (timestamp >= moment(f"{year:04d}"))
        & (timestamp <= moment(f"{year:04d}-12-31 23:59:59.999999"))
        for year in years
    )
    return reduce(or_, year_predicates, timestamp.isNull() & F.lit(0 in years))


def _list_files(spark: SparkSession, folder: str) -> list[str]:
    try:
        files = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        ).inputFiles()
    except AnalysisException as error:
        raise FileNotFoundError(f"{folder} does not exist") from error
    if not files:
        raise FileNotFoundError(f"{folder} holds no files")
    return files


def _load_csv_files(
    spark: SparkSession, files: list[str], column_types: Mapping[str, str]
) -> LoadedFolder:
    """Load CSV files with one reader per distinct header, as Spark maps columns by position."""
    first_lines = (
        spark.read.text(_uris_to_glob_patterns(files))
        .filter("_metadata.file_block_start = 0")
        .selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS line_no"
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "line_no").alias("line"))
    )
    # Collecting the paths is safe because Spark already holds the file listing on the driver.
    file_groups = first_lines.groupBy("line").agg(F.collect_set("file_path")).collect()
    file_groups = [
        (header, paths)
        for line, paths in file_groups
        if (header := _parse_header(line))
    ]
    malformed_paths = _find_malformed_files(spark, file_groups)
    file_groups = [
        (header, valid_paths)
        for header, paths in file_groups
        if (valid_paths := set(paths) - malformed_paths)
    ]
    if not file_groups:
        raise ValueError("none of the CSV files is readable")

    skipped = sorted(
        _normalise_uris(files).difference(
            *(_normalise_uris(paths) for _, paths in file_groups)
        )
    )
    for path in skipped:
        log.warning("skipped unreadable file %s", path)
    df = union_all(_read_csv(spark, header, paths) for header, paths in file_groups)
    typed_columns = {
        name: F.col(name).try_cast(column_types[name])
        for name in df.columns
        if name in column_types
    }
    return LoadedFolder(df.withColumns(typed_columns), skipped)


def _parse_header(line: str) -> Header:
    line = line.removeprefix("\N{BYTE ORDER MARK}")
    if "\N{REPLACEMENT CHARACTER}" in line or "\N{NULL}" in line:
        return ()
    names = tuple(
        name or f"_c{index}" for index, name in enumerate(next(csv.reader([line]), ()))
    )
    return names if len({name.lower() for name in names}) == len(names) else ()


def _find_malformed_files(
    spark: SparkSession, file_groups: list[tuple[Header, list[str]]]
) -> set[str]:
    """Find files with a field count mismatch, which Spark detects only if all fields are read."""
    malformed_paths = set()
    for header, paths in file_groups:
        records = _read_csv(spark, (*header, "_corrupt_record"), paths)
        corrupt_by_file = records.filter("_corrupt_record IS NOT NULL").groupBy(
            "_metadata.file_path"
        )
        malformed_paths |= {
            path for path, _ in corrupt_by_file.agg(F.max(F.hash("*"))).collect()
        }
    return malformed_paths


def _read_csv(spark: SparkSession, header: Header, files: Iterable[str]) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in header])
    return spark.read.options(**READ_OPTIONS["csv"]).csv(
        _uris_to_glob_patterns(files), schema
    )


def _uris_to_glob_patterns(uris: Iterable[str]) -> list[str]:
    """Decode and escape file URIs, since Spark lists files as URIs but reads paths as globs."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]


def _normalise_uris(uris: Iterable[str]) -> set[str]:
    return {unquote(uri).replace(":///", ":/", 1) for uri in uris}
