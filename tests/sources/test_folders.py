import pytest

from dockpulse.operators.columns import drop_empty_columns
from dockpulse.sources.folders import load_folder, write_yearly_files
from dockpulse.sources.tables import TRIP_COLUMNS, read_table
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_yearly_files_round_trip(spark, odd_data, out_dir, file_format):
    trips = read_table(spark, odd_data, "trips")
    write_yearly_files(trips, "start_time", out_dir, file_format)
    loaded = load_folder(spark, out_dir, TRIP_COLUMNS | {"row_no": "BIGINT"})
    assert loaded.skipped == []
    assert_same_rows(
        collect_dicts(loaded.rows), collect_dicts(drop_empty_columns(trips))
    )
    with pytest.raises(FileExistsError):
        write_yearly_files(trips, "start_time", out_dir, file_format)


def test_large_year_partition_is_split_across_files(spark, out_dir):
    rides = spark.range(250_000, numPartitions=1).selectExpr(
        "id", "TIMESTAMP_NTZ '2025-05-01' at"
    )
    write_yearly_files(rides, "at", out_dir, "csv")
    loaded = load_folder(spark, out_dir).rows
    assert len(loaded.inputFiles()) == 2
    assert loaded.count() == loaded.distinct().count() == 250_000


def test_unreadable_csv_files_are_skipped_and_reported(spark, tmp_path):
    # The corrupt files are synthetic.
    files = {
        "a [1].csv": b"x,y\n1,2\n",
        "b.CSV": b"\xef\xbb\xbfz,x\r\n3,4\r\n",
        "binary.csv": b"\xff\xfe\x00\x01",
        "ragged.csv": b"x,y\n5,6\n7,8,9\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    df, skipped_paths = load_folder(spark, tmp_path, {"x": "INT"})
    assert collect_tuples(df, "x", "y", "z") == [(1, "2", None), (4, None, "3")]
    assert [path.rpartition("/")[2] for path in skipped_paths] == [
        "binary.csv",
        "ragged.csv",
    ]


def test_loads_single_file(spark, tmp_path):
    (tmp_path / "rides.csv").write_text("x,y\n1,2\n")
    assert collect_tuples(load_folder(spark, tmp_path / "rides.csv").rows) == [
        ("1", "2")
    ]


def test_empty_columns_can_be_dropped(spark, tmp_path):
    (tmp_path / "rides.csv").write_text("x,y\n1,\n")
    assert load_folder(spark, tmp_path, keep_empty_columns=False).rows.columns == ["x"]


@pytest.mark.parametrize(
    ("names", "error", "complaint"),
    [
        ([], FileNotFoundError, "no files"),
        (["a.txt"], ValueError, "unsupported"),
        (["a.csv", "b.parquet"], ValueError, "mixes"),
    ],
)
def test_rejects_invalid_or_missing_folder(spark, tmp_path, names, error, complaint):
    for name in names:
        (tmp_path / name).write_text("x\n1\n")
    with pytest.raises(error, match=complaint):
        load_folder(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="does not exist"):
        load_folder(spark, tmp_path / "absent")
