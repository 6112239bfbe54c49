"""Check stateful retraining and promotion decisions against row-by-row reference implementations."""

from datetime import datetime, timedelta
from json import loads

import pytest

from dockpulse.plans.models.registry import model_promotion_replay
from dockpulse.plans.monitoring.retraining import (
    request_retraining,
    retrain_cooldown_replay,
)
from dockpulse.settings import RetrainingLimits
from tests.helpers import group_rows, run_duckdb_query, read_table_rows, collect_tuples


def replay_reports(reports):
    retrain_times = []
    for report in sorted(
        reports, key=lambda report: (report["fetched_at"], report["document_id"])
    ):
        body = loads(report["doc"])
        status = body.get("overall_status")
        context = body.get("context") or {}
        ages = [report["fetched_at"] - time for time in retrain_times]
        branch = "critical"
        if status != "CRITICAL" and body.get("recommended_action") != "retrain":
            branch = "warning" if status == "WARNING" else "healthy"
            decision = "none"
        elif context.get("demo_mode") and context.get("drift_injected"):
            decision = "demo"
        elif any(age < timedelta(days=1) for age in ages):
            decision = "cooldown"
        elif sum(age < timedelta(days=7) for age in ages) >= 3:
            decision = "weekly_limit"
        else:
            decision = "retrain"
            retrain_times.append(report["fetched_at"])
        yield report["document_id"], branch, decision, len(retrain_times)


def replay_training_runs(runs):
    production_run, registry, version = None, {}, 0
    for _, candidates in sorted(group_rows(runs, "trained_on").items()):
        run = min(
            candidates,
            key=lambda r: (r["test_r2"] is None, -(r["test_r2"] or 0), r["run_id"]),
        )
        failures = failed_checks(run)
        if failures:
            registry[run["run_id"]] = [failures, None, None, "rejected"]
            continue
        version += 1
        reason = get_promotion_reason(run, production_run)
        registry[run["run_id"]] = ["", version, reason, "staging"]
        if reason != "below_thresholds":
            if production_run:
                registry[production_run["run_id"]][-1] = "archived"
            production_run, registry[run["run_id"]][-1] = run, "production"
    return [(run_id, *entry) for run_id, entry in registry.items()]


def failed_checks(run):
    issues = run["baseline_issues"], run["mitigated_issues"]
    checks = {
        "r2": run["test_r2"] is not None and run["test_r2"] >= 0.65,
        "mae": run["test_mae"] is not None and run["test_mae"] <= 120,
        "bias": None not in issues and issues[0] - issues[1] >= -2,
    }
    return ",".join(name for name, passed in checks.items() if not passed)


def get_promotion_reason(run, production_run):
    if not production_run:
        return "first"
    if run["baseline_issues"] > run["mitigated_issues"]:
        return "bias"
    r2_gain = run["test_r2"] - production_run["test_r2"]
    if r2_gain > 0.01 and run["test_mae"] < production_run["test_mae"]:
        return "performance"
    return "r2" if r2_gain > 0.02 else "below_thresholds"


@pytest.mark.usefixtures("at_any_size", "daylight_saving_zone")
def test_retraining_limits(spark, odd_data, workspace, out_dir):
    documents = run_duckdb_query(odd_data, "readable_documents").to_pylist()
    reports = [row for row in documents if row["feed"] == "drift_report" and row["doc"]]
    decisions_by_area = {
        area: list(replay_reports(rows))
        for area, rows in group_rows(reports, "area_id").items()
    }
    expected = sorted(row for rows in decisions_by_area.values() for row in rows)
    assert len({decision for _, _, decision, _ in expected}) == 5

    result_df = retrain_cooldown_replay(
        spark, odd_data, out_dir, RetrainingLimits(history_length=4)
    )
    assert (
        collect_tuples(result_df, "document_id", "branch", "decision", "retrainings")
        == expected
    )
    for area, history in workspace.table("retraining_history", "json").read().collect():
        retrain_document_ids = [
            document_id
            for document_id, _, decision, _ in decisions_by_area[area]
            if decision == "retrain"
        ]
        assert [entry.document_id for entry in history] == retrain_document_ids[-4:]


def test_live_requests_respect_retraining_limits(workspace):
    request_times = (
        datetime(2025, 1, 1) + timedelta(hours=hours)
        for hours in (0, 23, 24, 48, 167, 168)
    )
    decisions = [request_retraining(workspace, 1, now) for now in request_times]
    assert decisions == [
        "retrain",
        "cooldown",
        "retrain",
        "retrain",
        "weekly_limit",
        "retrain",
    ]
    assert request_retraining(workspace, 2, datetime(2025, 1, 8)) == "retrain"


@pytest.mark.parametrize("data", ["odd_data", "small_data"])
def test_model_promotions_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    runs_by_area = group_rows(read_table_rows(data_dir, "model_runs"), "area_id")
    expected = sorted(
        row for runs in runs_by_area.values() for row in replay_training_runs(runs)
    )
    result_df = model_promotion_replay(spark, data_dir)
    assert (
        collect_tuples(
            result_df, "run_id", "failed_checks", "version", "reason", "status"
        )
        == expected
    )
