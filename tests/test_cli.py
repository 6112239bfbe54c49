from datetime import date

from dockpulse.catalog import discover_jobs
from dockpulse.cli import build_parser, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_runs_job_and_writes_result(spark, tiny_data, out_dir):
    main(["college_size_by_city", tiny_data, "--cities", "2", "--result", out_dir])
    assert spark.read.parquet(out_dir).count() == 2
