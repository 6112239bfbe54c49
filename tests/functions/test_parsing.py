from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockpulse.functions import parsing

CASES = {
    parsing.parse_number: {
        "1": 1.0,
        " -2.5e1 ": -25.0,
        ".5": 0.5,
        **dict.fromkeys(["", "NaN", "inf", "1f", "1,5", None]),
    },
    parsing.parse_timestamp: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 00:00:01.25": datetime(2024, 1, 1, 0, 0, 1, 250_000),
        **dict.fromkeys(
            [
                "2024",
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01T00:00:00",
            ]
        ),
    },
    parsing.parse_iso_minute: {
        "2025-07-01T08:15:30+02:00": datetime(2025, 7, 1, 8, 15),
        **dict.fromkeys(
            ["", "2025-07-01 08:15", " 2025-07-01T08:15", "2025-13-01T08:15"]
        ),
    },
    parsing.parse_switch: {
        "1": True,
        "true": True,
        "0": False,
        "false": False,
        "2": None,
    },
    parsing.year_in_name: {
        "rides_202403.zip": 2024,
        "x1999_2025": 1999,
        "batch_1850": None,
    },
    parsing.month_in_name: {
        "rides_2024_03.zip": 3,
        "2024_batch_26_7.zip": 7,
        **dict.fromkeys(["202403.zip", "2024_13_05.zip", "2024_0.zip"]),
    },
}


@pytest.mark.parametrize("parser", CASES)
@pytest.mark.usefixtures("daylight_saving_zone")
def test_parses_only_well_formed_input(frame, parser):
    df = frame("text STRING", *zip(CASES[parser]))
    assert dict(df.select("text", parser(F.col("text"))).collect()) == CASES[parser]


def test_parse_json_object_requires_single_valid_object(frame):
    # These invalid payloads are synthetic test data.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}, {"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
        "null",
        "",
        None,
    ]
    df = frame("body STRING", *zip([*invalid, ' {"a": 1, "b": [2]}\n', "{}"]))
    parsed = dict(
        df.select("body", parsing.parse_json_object("body", "a INT")).collect()
    )
    assert parsed == dict.fromkeys(invalid) | {
        ' {"a": 1, "b": [2]}\n': (1,),
        "{}": (None,),
    }
