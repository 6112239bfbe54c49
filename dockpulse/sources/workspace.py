"""Output storage for a job's versioned tables and reports.

Data files are immutable. Each write goes to a new directory and is committed by a numbered JSON
manifest listing the table's directories. A run that fails before the commit leaves the table
unchanged, and a job can read a table while computing its next version.
"""

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockpulse.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from dockpulse.sources.storage import Folder, get_checkpoint_dir, generate_unique_name

log = logging.getLogger(__name__)

_UNPARTITIONED = "all"

# Sentinel for dynamic partition overwrite: replace only the partitions present in the new data.
PARTITIONS_WRITTEN = "written"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: each partition's data directories, plus writer-supplied metadata."""

    number: int = 0
    written_at: str | None = None
    schema: dict[str, Any] | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A single-writer table, loaded at the version that was latest when it was opened.

    If ``split_by`` is set, written rows must have an integer partition column of that name. The
    column is not returned on read.
    """

    def __init__(
        self, folder: Folder, file_format: str = "parquet", split_by: str | None = None
    ):
        self.folder = folder
        self.file_format = file_format
        self.split_by = split_by
        self._versions = folder / "versions"
        manifests = self._versions.names()
        self.version = (
            TableVersion(**self._versions.read_json(manifests[-1]))
            if manifests
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version.number > 0

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        selected_partitions = (
            self.version.parts if partitions is None else map(str, partitions)
        )
        paths = [
            f"{self.folder.path}/{name}"
            for partition in selected_partitions
            for name in self.version.parts.get(partition, ())
        ]
        spark = self.folder.spark
        schema = StructType.fromJson(self.version.schema)
        if not paths:
            null_columns = (
                F.lit(None).cast(col.dataType).alias(col.name) for col in schema
            )
            return spark.range(0).select(*null_columns)
        reader = spark.read.schema(schema).options(**READ_OPTIONS[self.file_format])
        return reader.load(paths, self.file_format)

    def write(
        self,
        rows: DataFrame,
        replacing: Iterable[int] | str | None = None,
        **metadata: Any,
    ) -> None:
        """Commit ``rows``, overwriting the partitions in ``replacing`` (all by default)."""
        name = generate_unique_name("data")
        target = self.folder / name
        writer = rows.write.options(**WRITE_OPTIONS[self.file_format])
        writer.save(target.path, self.file_format, partitionBy=self.split_by)
        if self.split_by:
            new_paths = {
                subdir.partition("=")[2]: f"{name}/{subdir}"
                for subdir in target.names()
            }
            rows = rows.drop(self.split_by)
        else:
            new_paths = {_UNPARTITIONED: name}

        if replacing == PARTITIONS_WRITTEN:
            replacing = new_paths
        replaced = set(self.version.parts if replacing is None else map(str, replacing))
        partitions = {
            key: dirs for key, dirs in self.version.parts.items() if key not in replaced
        }
        for partition, path in new_paths.items():
            partitions[partition] = [*partitions.get(partition, ()), path]
        version = TableVersion(
            self.version.number + 1,
            datetime.now(UTC).isoformat(),
            rows.schema.jsonValue(),
            partitions,
            {**self.version.notes, **metadata},
        )
        self._versions.create_json(f"{version.number:09d}.json", asdict(version))
        self.version = version

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        """Append ``rows`` to the table in a new commit."""
        self.write(rows, replacing=(), **metadata)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for retention policies."""
        used = {
            name.partition("/")[0]
            for names in self.version.parts.values()
            for name in names
        }
        data_dirs = (name for name in self.folder.names() if name.startswith("data_"))
        return [(self.folder / name).path for name in data_dirs if name not in used]


class Workspace:
    """A job's output directory: ``out_dir`` if given, otherwise a new one in shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(
            spark,
            out_dir
            or f"{get_checkpoint_dir(spark)}/{generate_unique_name('dockpulse')}",
        )

    def table(
        self, name: str, file_format: str = "parquet", split_by: str | None = None
    ) -> Table:
        """Open a table in this workspace. The table does not have to exist yet."""
        return Table(self.folder / name, file_format, split_by)

    def publish(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``rows`` as the next version of a table and read it back."""
        table = self.table(name, file_format)
        table.write(rows)
        return table.read()

    def report(self, name: str, content: dict[str, Any]) -> None:
        """Write a small timestamped JSON report."""
        report_dir = self.folder / "reports" / name
        file_name = f"{generate_unique_name(name)}.json"
        report_dir.create_json(file_name, content)
        log.info("wrote %s/%s", report_dir.path, file_name)

    def latest_report(self, name: str) -> dict[str, Any]:
        """Read the latest report with the given name."""
        report_dir = self.folder / "reports" / name
        file_names = report_dir.names()
        if not file_names:
            raise FileNotFoundError(f"no report has been written to {report_dir.path}")
        return report_dir.read_json(file_names[-1])
