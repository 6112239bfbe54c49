"""Directory and small-file utilities for any Hadoop-compatible file system."""

import json
import math
import tempfile
import threading
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

_SETUP_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if checkpoint_dir is None:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="dockpulse-")
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{prefix}_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"


class Folder:
    """A handle to a directory that may not exist yet. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path is an existing directory."""
        fs, hadoop_path = self._locate()
        return fs.isDirectory(hadoop_path)

    def names(self) -> list[str]:
        """List non-hidden entries, sorted. Intended for commit, version or partition listings."""
        if not self.exists():
            return []
        fs, hadoop_path = self._locate()
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(name)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        temp_name = generate_unique_name("_draft")
        self.write_json(temp_name, content)
        fs, target_path = self._locate(name)
        if fs.exists(target_path) or not fs.rename(
            self._locate(temp_name)[1], target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file in place, overwriting any existing file."""
        text = json.dumps(
            _replace_non_finite(content), indent=2, ensure_ascii=False, default=str
        )
        fs, hadoop_path = self._locate(name)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _locate(self, name: str = "") -> tuple[Any, Any]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def _replace_non_finite(content: Any) -> Any:
    if isinstance(content, dict):
        return {key: _replace_non_finite(value) for key, value in content.items()}
    if isinstance(content, (list, tuple)):
        return [_replace_non_finite(value) for value in content]
    return (
        None if isinstance(content, float) and not math.isfinite(content) else content
    )
