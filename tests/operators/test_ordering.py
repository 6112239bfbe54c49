import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from dockpulse.operators import ordering
from tests.helpers import get_physical_plan, spark_settings, collect_tuples

pytestmark = pytest.mark.usefixtures("at_any_size")

GROUPS = {
    "hot": range(0, 270, 9),
    None: range(1, 30, 9),
    "single": [2],
    "": range(3, 60, 9),
}


@pytest.fixture
def rows(frame):
    records = [(name, time) for name, times in GROUPS.items() for time in times]
    return frame(
        "name STRING, time BIGINT", *random.Random(1).sample(records, len(records))
    )


def test_add_global_row_number(rows):
    numbered_df, count = ordering.add_global_row_number(
        rows, [F.desc("time")], "number"
    )
    times = sorted((time for times in GROUPS.values() for time in times), reverse=True)
    assert count == len(times)
    assert collect_tuples(numbered_df, "number", "time") == list(enumerate(times, 1))


def test_add_global_row_number_handles_empty_input(rows):
    numbered_df, count = ordering.add_global_row_number(
        rows.filter("time < 0"), ["time"], "number"
    )
    assert count == numbered_df.count() == 0


def test_running_totals_carry_across_range_partitions(rows):
    totals_df = ordering.add_running_totals(
        rows, ["name"], ["time"], {"total": F.col("time")}
    )
    expected = [
        pair for times in GROUPS.values() for pair in zip(times, accumulate(times))
    ]
    assert collect_tuples(totals_df, "time", "total") == sorted(expected)


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_k_per_group_applies_partial_limit_before_final_ranking(
    spark, rows, threshold
):
    with spark_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = ordering.top_k_per_group(rows, ["name"], ["time"], 2, "place")
        expected = [pair for times in GROUPS.values() for pair in zip(times, (1, 2))]
        assert collect_tuples(top_df, "time", "place") == sorted(expected)
        assert ("Partial" if threshold == "1000" else "_range") in get_physical_plan(
            top_df
        )


def test_fold_processes_each_group_in_order(rows):
    def append_time(acc, row):
        return F.concat(acc, F.lit(" "), row["time"].cast("string"))

    folded_df = ordering.fold_in_order(
        rows, ["name"], ["time"], F.lit(""), append_time, "seen"
    )
    expected = {
        name: "".join(f" {time}" for time in times) for name, times in GROUPS.items()
    }
    assert dict(folded_df.collect()) == expected


def test_forward_backward_fill_spans_all_null_partitions(frame):
    non_null_values = {3: "", 90: "late"}
    df = frame(
        "n INT, ahead STRING, back STRING",
        *((n, *[non_null_values.get(n)] * 2) for n in range(99)),
    )
    filled_df = ordering.forward_backward_fill(
        df, ["n"], forward=["ahead"], backward=["back"]
    )
    _, forward_filled, backward_filled = zip(*collect_tuples(filled_df))
    assert list(forward_filled) == [None] * 3 + [""] * 87 + ["late"] * 9
    assert list(backward_filled) == [""] * 4 + ["late"] * 87 + [None] * 8
