"""Dataset staleness checks, upload manifests and baseline retention."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.columns import alias_columns
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.operators.ordering import add_group_row_number
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Workspace

DATASETS = ("trips", "weather", "colleges")
CLEANED_FILE = "after_duplicates.pkl"

# Directory names, file names and suffixes excluded from upload, in addition to hidden paths.
EXCLUDED_NAMES = ("temp", "tmp", "__pycache__", "dvc.lock", "dvc.yaml")
EXCLUDED_SUFFIXES = (".dvc", ".pyc", ".pyo")
# Files matching these names or name substrings are exempt from the upload size limit.
PRIORITY_NAMES = ("after_missing_data.pkl", "raw_data.pkl")
PRIORITY_SUBSTRINGS = (CLEANED_FILE, "_metadata.json")
LARGE_FILE_BYTES = 50 * 2**20
MAX_FILE_BYTES = 500 * 2**20

_BASELINE_PATH_PATTERN = r"^[^/]+/baselines/baseline_v(\d{1,9})\.pkl\z"


def dataset_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the raw files are newer than the cleaned file for each site and dataset."""
    in_dataset_dir = "size(segments) = 4 AND get(segments, 2) = dataset"
    is_raw = f"""{in_dataset_dir} AND get(segments, 1) = 'raw' AND (dataset != 'trips'
        OR startswith(name, 'trips_') AND endswith(name, '.parquet'))"""
    is_cleaned = f"{in_dataset_dir} AND get(segments, 1) = 'processed' AND name = '{CLEANED_FILE}'"
    reason = (
        F.when(F.col("raw_files") == 0, "no_raw_data")
        .when(F.col("processed_modified").isNull(), "processed_missing")
        .when(F.expr("raw_modified > processed_modified"), "raw_updated")
        .otherwise("up_to_date")
    )
    return (
        _read_file_listing(spark, data_dir)
        .withColumn("dataset", F.explode(F.lit(list(DATASETS))))
        .groupBy("site", "dataset")
        .agg(
            F.expr(f"count_if({is_raw}) AS raw_files"),
            F.expr(f"max(modified_at) FILTER (WHERE {is_raw}) AS raw_modified"),
            F.expr(
                f"max(modified_at) FILTER (WHERE {is_cleaned}) AS processed_modified"
            ),
        )
        .withColumn("reason", reason)
        .withColumn(
            "needs_cleaning", F.col("reason").isin("processed_missing", "raw_updated")
        )
    )


def upload_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the files each site would upload, skip or exclude.

    The manifest is written as JSON to a dated directory, which ``manifest_latest.json`` points to.
    """
    name, size = F.col("name"), F.col("size_bytes")

    def is_excluded_segment(segment: Column) -> Column:
        return segment.startswith(".") | segment.isin(*EXCLUDED_NAMES)

    files = _read_file_listing(spark, data_dir).withColumns(
        {
            "excluded": F.exists("segments", is_excluded_segment)
            | F.exists(
                F.lit(list(EXCLUDED_SUFFIXES)), lambda suffix: name.endswith(suffix)
            ),
            "priority": name.isin(*PRIORITY_NAMES)
            | F.exists(
                F.lit(list(PRIORITY_SUBSTRINGS)), lambda substr: name.contains(substr)
            ),
        }
    )
    is_excluded = F.col("excluded")
    is_priority = F.col("priority")
    is_selected = ~is_excluded & (is_priority | (size <= MAX_FILE_BYTES))
    aggregates = {
        "excluded_files": F.count_if(is_excluded),
        "skipped_files": F.count_if(~is_excluded & ~is_selected),
        "selected_files": F.count_if(is_selected),
        "priority_files": F.count_if(is_selected & is_priority),
        "large_files": F.count_if(is_selected & (size > LARGE_FILE_BYTES)),
        "total_bytes": F.sum(F.when(is_selected, size).otherwise(0)),
    }
    manifest, totals = checkpoint_with_metrics(
        files.groupBy("site").agg(*alias_columns(aggregates)),
        **{c: F.sum(c) for c in aggregates},
    )

    table = Workspace(spark, out_dir).table("manifest", "json")
    table.write(manifest)
    latest = {
        "written_at": table.version.written_at,
        "sites": table.version.parts,
        **totals,
    }
    table.folder.write_json("manifest_latest.json", latest)
    return manifest


def baseline_retention(spark: SparkSession, data_dir: str, keep: int = 5) -> DataFrame:
    """Mark each site's latest ``keep`` monitoring baselines as 'keep' and the rest as 'remove'."""
    files = _read_file_listing(spark, data_dir).filter(
        F.col("path").contains("/baselines/baseline_v")
    )
    version = F.regexp_extract("path", _BASELINE_PATH_PATTERN, 1).try_cast("int")
    baselines = files.select("path", "site", version.alias("version")).dropna()
    metadata = files.selectExpr("path AS metadata_path")
    return (
        add_group_row_number(
            baselines, ["site"], [F.desc("version"), "path"], "recency"
        )
        .withColumn("expected", F.regexp_replace("path", r"\.pkl\z", "_metadata.json"))
        .join(metadata, F.expr("expected = metadata_path"), "left")
        .selectExpr(
            "path",
            "site",
            "version",
            "int(recency) AS recency",
            f"if(recency <= {keep}, 'keep', 'remove') AS action",
            "metadata_path",
        )
    )


def _read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_files").selectExpr(
        "*",
        "split(path, '/') AS segments",
        "substring_index(path, '/', 1) AS site",
        "substring_index(path, '/', -1) AS name",
    )
