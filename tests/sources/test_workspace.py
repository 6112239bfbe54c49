from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dockpulse.sources.storage import get_checkpoint_dir
from tests.helpers import collect_tuples


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
@pytest.mark.usefixtures("daylight_saving_zone")
def test_values_round_trip_in_every_format(frame, workspace, file_format):
    strings = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "back\\",
        "🚲",
        "null",
        "#hash",
    ]
    strings += ["old\rbreak", "dos\r\nbreak", "ends\r", "nul\0", '"', '""', " "]
    df = frame(
        "text STRING, x DOUBLE, at TIMESTAMP_NTZ",
        *((text, 0.1 + 0.2, datetime(2024, 3, 10, 2, 30, 0, 1)) for text in strings),
        ("gaps", None, None),
    )
    assert collect_tuples(workspace.publish("copy", df, file_format)) == collect_tuples(
        df
    )


def test_overwrite_and_append_affect_only_target_partitions(frame, workspace):
    table = workspace.table("rides", split_by="year")
    table.write(frame("n INT, year INT", (1, 2024), (2, 2025)))
    initial_snapshot = table.read()
    table.write(frame("n INT, year INT", (3, 2025)), replacing=[2025], batch=7)
    table.append(frame("n INT, year INT", (4, 2024)))

    reopened = workspace.table("rides", split_by="year")
    assert collect_tuples(reopened.read()) == [(1,), (3,), (4,)]
    assert collect_tuples(reopened.read([2025, 1999])) == [(3,)]
    assert reopened.version.notes == {"batch": 7}
    assert collect_tuples(initial_snapshot) == [(1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers")
    table.write(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.write(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "disk full").isNull())
        )
    assert workspace.table("numbers").read().count() == 2
    assert len(table.unused_folders()) == 1


def test_conflicting_write_is_rejected(spark, workspace):
    first_writer = workspace.table("numbers")
    second_writer = workspace.table("numbers")
    first_writer.write(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.write(spark.range(2))


def test_reports_are_valid_json_and_latest_is_returned(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.latest_report("scores")
    workspace.report("scores", {"r2": 0.5})
    workspace.report("scores", {"r2": float("nan")})
    assert workspace.latest_report("scores") == {"r2": None}


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    get_checkpoint_dir(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
    )
    assert checkpoint_dirs == ["hdfs:///shared"]
