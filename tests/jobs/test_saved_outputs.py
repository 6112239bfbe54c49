"""Tests for the lookups, manifests and reports that jobs write alongside their results."""

import pytest

from dockpulse.plans.demand.bias_features import bias_features_and_weights
from dockpulse.plans.demand.lookups import hour_of_day_profile, station_ride_shares
from dockpulse.plans.demand.serving import request_demand_estimates
from dockpulse.plans.evaluation.bias import forecast_bias_flags
from dockpulse.plans.evaluation.errors import mitigation_comparison
from dockpulse.plans.housekeeping.files import upload_manifest
from tests.helpers import assert_same_rows, collect_dicts, read_table_rows


def test_hourly_profile_lookup(spark, odd_data, workspace, out_dir):
    profile = hour_of_day_profile(spark, odd_data, out_dir).collect()
    lookup = workspace.latest_report("usual_rides")
    assert all(
        lookup[row.day_type][str(row.hour)] == row.lookup_rides for row in profile
    )


def test_station_share_lookup(spark, odd_data, workspace, out_dir):
    shares = station_ride_shares(spark, odd_data, out_dir).collect()
    lookup = workspace.table("station_name_shares", "json").read().first().shares
    assert lookup == {row.station_name: round(row.share, 6) for row in shares}


def test_every_demand_request_is_served_or_rejected(
    spark, odd_data, workspace, out_dir
):
    served = request_demand_estimates(spark, odd_data, out_dir).collect()
    rejected = workspace.table("refused_requests", "json").read().collect()
    requests = [
        row
        for row in read_table_rows(odd_data, "rider_requests")
        if row["kind"] == "predict"
    ]
    assert sorted(row.request_id for row in served + rejected) == [
        r["request_id"] for r in requests
    ]


def test_training_quantiles_and_weights(spark, odd_data, workspace, out_dir):
    weighted_df = bias_features_and_weights(spark, odd_data, out_dir).filter(
        "weight IS NOT NULL"
    )
    max_weight = max(row.weight for row in weighted_df.collect())
    report = workspace.latest_report("training_weights")
    assert (report["mean"], report["greatest"]) == pytest.approx((1, max_weight))
    assert report["too_heavy"] == (max_weight > 2)
    assert None not in workspace.latest_report("training_quantiles").values()


def test_bias_report(spark, odd_data, workspace, out_dir):
    flagged = collect_dicts(
        forecast_bias_flags(spark, odd_data, out_dir).filter("flagged")
    )
    report = workspace.latest_report("bias")
    assert_same_rows(report["findings"], flagged)
    assert set(report["advice"]) == {row["advice"] for row in flagged} != set()
    assert report["overall"]["mae"] > 0


def test_comparison_report(spark, odd_data, workspace, out_dir):
    comparison = collect_dicts(mitigation_comparison(spark, odd_data, out_dir))
    assert_same_rows(workspace.latest_report("comparison")["metrics"], comparison)


def test_manifest(spark, odd_data, workspace, out_dir):
    sites = collect_dicts(upload_manifest(spark, odd_data, out_dir))
    table = workspace.table("manifest", "json")
    assert_same_rows(collect_dicts(table.read()), sites)
    latest = table.folder.read_json("manifest_latest.json")
    assert latest["total_bytes"] == sum(site["total_bytes"] for site in sites)
