"""Small synthetic input tables covering edge cases that may occur in real data.

They include nulls, NaN, ties, duplicate rows, a hot key with a third of the rows, hours that
daylight saving skips or repeats, and names that differ only by case, whitespace or Unicode form.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from dockpulse.sources.tables import LOGGED_FLAG_FEATURES, LOGGED_NUMERIC_FEATURES

NAMES = [
    "Hub",
    "hub",
    "Hub ",
    "Café",
    "Cafe\u0301",
    'A, "B"',
    "",
    "～",
    "🚲 Dock",
    "100%_x",
    "Ω" * 300,
]
STATION_IDS = [f"S{number}" for number in range(40)]
LAST_POLL = datetime(2025, 12, 31, 15)

_DST_TRANSITIONS = [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30)]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"data": {"stations": [',
    "[]",
    "{} trailing",
    "7",
]


class RandomDataGenerator(random.Random):
    def gappy(self, value, missing_rate=0.08):
        """Replace the value with None (None or NaN for floats) with probability `missing_rate`."""
        missing_value = (
            self.choice([None, math.nan]) if isinstance(value, float) else None
        )
        return missing_value if self.random() < missing_rate else value

    def skewed(self, options):
        """Choose a random option, returning the first at least a third of the time."""
        return options[0] if self.random() < 0.35 else self.choice(options)

    def position(self):
        """Return a random (latitude, longitude) from a coarse grid, so duplicates are common."""
        return (
            42 + self.randrange(5) ** 2 * 0.0031,
            -71 + self.randrange(5) ** 3 * 0.0007,
        )

    def repeating(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))


def make_edge_case_tables():
    rng = RandomDataGenerator(7)
    return {
        "trips": _make_trips(rng),
        "weather_observations": rng.repeating(_make_weather(rng)),
        "colleges": _make_colleges(rng),
        "stations": _make_stations(rng),
        "station_status": rng.repeating(_status(rng)),
        "station_forecasts": rng.repeating(_make_forecasts(rng)),
        "prediction_log": rng.repeating(_predictions(rng)),
        "rider_requests": _make_requests(rng),
        "model_runs": _make_model_runs(rng),
        "feed_documents": _make_documents(rng),
        "stored_files": _make_files(rng),
    }


def _make_trips(rng):
    period_starts = [
        datetime(2024, 12, 25),
        datetime(2025, 7, 28),
        datetime(2025, 10, 1),
        datetime(2025, 12, 20),
    ]
    rows = []
    for row_no in rng.sample(range(10**12), 2500):
        start = rng.choice(period_starts) + timedelta(
            seconds=rng.uniform(0, 10 * 86400)
        )
        if rng.random() < 0.1:
            start = rng.choice(_DST_TRANSITIONS)
        seconds = rng.choice([-60.0, 0.0, 0.25, 86400.0] + [rng.uniform(60, 7200)] * 16)
        row = {
            "row_no": row_no,
            "ride_id": rng.skewed(
                ["again", None, ""] + [f"r{rng.randrange(4000)}"] * 60
            ),
            "rideable_type": rng.gappy("classic"),
            "start_time": rng.gappy(start, 0.03),
            "stop_time": rng.gappy(start + timedelta(seconds=seconds), 0.03),
            "user_type": rng.gappy(rng.choice(["member", "Member", "casual", ""])),
            "duration": rng.gappy(seconds, 0.7),
            "birth_year": rng.gappy(float(rng.randrange(1950, 2005)), 0.995),
        }
        for prefix in ("start", "end"):
            latitude, longitude = rng.position()
            row |= {
                f"{prefix}_station_id": rng.gappy(rng.skewed(STATION_IDS[:14])),
                f"{prefix}_station_name": rng.gappy(rng.skewed(NAMES), 0.03),
                f"{prefix}_station_latitude": rng.gappy(latitude, 0.03),
                f"{prefix}_station_longitude": rng.gappy(longitude, 0.03),
            }
        rows.append(row)
    return rows + [row | {"row_no": -index} for index, row in enumerate(rows[:50], 1)]


def _make_weather(rng):
    start_dates = [
        date(2024, 3, 8),
        date(2024, 12, 29),
        date(2025, 7, 27),
        date(2025, 9, 30),
        date(2025, 12, 22),
    ]
    return [
        {
            "obs_date": start_date + timedelta(days),
            "datatype": datatype,
            "value": rng.gappy(rng.choice([0.0, 10.0, 25.0, -3.5, 31.0])),
            "fetch_no": rng.randrange(1, 3),
        }
        for start_date in start_dates
        for days in range(9)
        for datatype in rng.choices(
            ["TMAX", "TMIN", "PRCP", "tmax", "SNOW"], k=rng.randrange(9)
        )
    ]


def _make_colleges(rng):
    enrollments = [-1.0, 0.0, 1.0, 1000.0, 1001.0, 5000.0, 10000.0, 50000.0, 9e6]
    return [
        {
            "objectid": objectid,
            "ref_id": rng.gappy(rng.randrange(3), 0.3),
            "name": rng.gappy(rng.choice([*NAMES, "two\nlines", "back\\slash"])),
            "city": rng.gappy(rng.skewed(NAMES)),
            "latitude": rng.gappy(rng.uniform(40, 44)),
            "x": rng.gappy(5.0),
            "cost": rng.gappy(rng.uniform(0, 7e4), 0.5),
            "numstudent": rng.gappy(rng.choice(enrollments), 0.2),
        }
        for objectid in range(120)
    ]


def _make_stations(rng):
    coordinates = [rng.position() for _ in range(33)] + [
        (90.0, 0.0),
        (0.0, 179.99),
        (-42.0, 109.0),
    ]
    return [
        {
            "station_id": station_id,
            "name": rng.choice([*NAMES, " Hub", "CAFÉ", "Nowhere"]),
            "lat": lat,
            "lon": lon,
            "capacity": rng.choice([None, 0, 4, 15, 30]),
            "area_id": rng.skewed(range(8)),
        }
        for station_id, (lat, lon) in zip(STATION_IDS, coordinates)
    ]


def _status(rng):
    return [
        {
            "station_id": station_id,
            "polled_at": LAST_POLL - timedelta(minutes=15 * polls_ago),
            "num_bikes_available": rng.gappy(rng.choice([0, 2, 3, 5, 6, 19, 25])),
            "num_docks_available": rng.gappy(rng.choice([0, 2, 3, 10])),
            "is_renting": rng.gappy(rng.random() < 0.8),
            "is_returning": rng.gappy(rng.random() < 0.8),
        }
        for station_id in STATION_IDS[3:]
        for polls_ago in rng.sample(range(6), 3)
    ]


def _make_forecasts(rng):
    flows = [-1.5, 0.0, 0.5, 2.5, 3.25, 7.0]
    return [
        {
            "station_id": station_id,
            "issued_at": issued_at,
            "forecast_time": issued_at + timedelta(hours=hour),
            "predicted_pickups": rng.gappy(rng.choice(flows)),
            "predicted_dropoffs": rng.gappy(rng.choice(flows)),
        }
        for issued_at in (
            datetime(2025, 12, 24, 8),
            datetime(2025, 12, 24, 12),
            LAST_POLL,
        )
        for station_id in STATION_IDS
        for hour in rng.sample(range(1, 9), rng.choice([0, 1, 6, 8, 8]))
    ]


def _predictions(rng):
    row_counts_by_month = {
        (2024, 3): 80,
        (2024, 12): 520,
        (2025, 9): 60,
        (2025, 10): 130,
        (2025, 11): 1,
        (2025, 12): 150,
    }
    rows = []
    for (year, month), row_count in row_counts_by_month.items():
        drift_factor = 2 if (year, month) == (2025, 12) else 1
        for _ in range(row_count):
            actual = float(rng.choice([0, 0, 5, 40, 41, 300]))
            row = {
                "prediction_id": len(rows),
                "area_id": rng.skewed(range(3 * drift_factor)),
                "target_hour": datetime(
                    year, month, rng.randint(1, 14), rng.randrange(24)
                ),
                "actual": rng.gappy(actual),
                "predicted": rng.gappy(
                    drift_factor * actual + rng.choice([-7.5, 0, 0, 2.25, 50, 1200])
                ),
                "baseline_predicted": rng.gappy(actual + rng.gauss(0, 30)),
            }
            row |= {
                name: rng.gappy(drift_factor * float(rng.randrange(-2, 9)))
                for name in LOGGED_NUMERIC_FEATURES
            }
            row |= {
                name: rng.gappy(int(rng.random() < 0.3))
                for name in LOGGED_FLAG_FEATURES
            }
            constant_features = {
                "member_ratio": 0.5,
                "prcp": 0.0,
                "distance_mean": None,
                "is_cold": 0,
            }
            rows.append(
                row | constant_features | {"is_hot": rng.randrange(drift_factor)}
            )
    return rows


def _make_requests(rng):
    timestamps = [
        None,
        "",
        "soon",
        "2025-02-30T10:00",
        "2025-07-29T24:00",
        "2025-07-29T03:10:00Z",
        "2024-03-10T02:30",
        "2025-07-29T08:00:00+02:00",
    ]
    search_texts = [
        None,
        "",
        " ",
        "HUB",
        "é",
        "e\u0301",
        "%",
        "_",
        "🚲 d",
        "ω" * 40,
        "nothing like it",
    ]
    outlier_coordinates = [(0.0, 0.0), (0.0, -179.99), (-89.0, 5.0)]
    return [
        {
            "request_id": request_id,
            "received_at": rng.choice(_DST_TRANSITIONS)
            + timedelta(hours=rng.randrange(48)),
            "kind": rng.choice(["predict", "nearest", "search"]),
            "area_id": rng.skewed(range(9)),
            "station_id": rng.choice([None, "", "S1", "S1", "unlisted"]),
            "for_time": rng.choice(timestamps),
            "temperature": rng.gappy(rng.choice([4.9, 5.0, 10.0, 30.0, 30.1])),
            "precipitation": rng.gappy(rng.choice([0.0, 0.1, 0.5, 0.6])),
            "lat": rng.gappy(lat + 0.00013),
            "lon": rng.gappy(lon + 0.00007),
            "search_text": rng.choice(search_texts),
        }
        for request_id in range(300)
        for lat, lon in [rng.choice([rng.position()] * 9 + outlier_coordinates)]
    ]


def _make_model_runs(rng):
    return [
        {
            "run_id": run_id,
            "area_id": rng.skewed(range(4)),
            "trained_on": date(2025, 1, 6) + timedelta(weeks=rng.randrange(30)),
            "model_type": rng.choice(["boosted", "forest"]),
            "test_r2": rng.gappy(
                rng.choice([0.0, 0.6, 0.65, 0.665, 0.68, 0.695, 0.8]), 0.15
            ),
            "test_mae": rng.gappy(rng.choice([0.0, 80.0, 90.0, 120.0, 121.0])),
            "test_rmse": rng.gappy(rng.choice([0.0, 100.0]), 0.3),
            "test_mape": rng.gappy(rng.uniform(5, 30)),
            "baseline_issues": rng.gappy(rng.choice([3, 3, 4])),
            "mitigated_issues": rng.gappy(rng.choice([3, 4, 4, 5, 6])),
        }
        for run_id in rng.sample(range(1000), 200)
    ]


def _make_documents(rng):
    def sample_fields(**fields):
        return {
            name: rng.gappy(value)
            for name, value in fields.items()
            if rng.random() < 0.9
        }

    def make_status_payload():
        entries = [
            sample_fields(
                station_id=rng.choice(STATION_IDS),
                num_bikes_available=rng.randrange(9),
                is_renting=rng.choice([0, 1, False, True]),
                unknown_field=[1],
            )
            for _ in range(rng.randrange(4))
        ]
        return sample_fields(
            last_updated=1_730_611_800, data=sample_fields(stations=entries)
        )

    def make_colleges_payload():
        records = [
            sample_fields(
                OBJECTID=rng.randrange(110, 130),
                Name=rng.choice(NAMES),
                Cost=rng.randrange(9),
            )
            for _ in range(rng.randrange(4))
        ]
        return sample_fields(
            features=[sample_fields(attributes=record) for record in records]
        )

    def make_drift_payload():
        details = {
            name: sample_fields(
                drift_detected=True, drift_score=rng.randrange(3), stattest_name="ks"
            )
            for name in rng.sample([*NAMES, "a.b", "$"], 3)
        }
        return sample_fields(
            report_date="20250601",
            overall_status=rng.skewed(["CRITICAL", "critical", "WARNING", "HEALTHY"]),
            recommended_action=rng.choice(["retrain", "none"]),
            alerts=["text"] * rng.randrange(3),
            context=sample_fields(
                demo_mode=rng.random() < 0.4, drift_injected=rng.random() < 0.4
            ),
            data_drift=sample_fields(
                drift_share=1, n_drifted_features=2, feature_details=details
            ),
        )

    payload_factories = {
        "drift_report": make_drift_payload,
        "station_status": make_status_payload,
        "colleges": make_colleges_payload,
    }
    rows = []
    for document_id in rng.sample(range(10_000), 320):
        feed = rng.skewed(list(payload_factories))
        body = json.dumps(payload_factories[feed](), indent=rng.choice([None, 1]))
        rows.append(
            {
                "document_id": document_id,
                "feed": feed,
                "area_id": rng.skewed(range(3)),
                "fetched_at": datetime(2024, 3, 1)
                + timedelta(hours=12 * rng.randrange(50)),
                "body": rng.choice(_MALFORMED_BODIES) if rng.random() < 0.15 else body,
            }
        )
    return rows


def _make_files(rng):
    relative_paths = [
        *(
            f"baselines/baseline_v{version}.pkl"
            for version in ("1", "2", "02", "9", "10", "77", "1" * 10, "x")
        ),
        "baselines/baseline_v2_metadata.json",
        "deep/baselines/baseline_v3.pkl",
        "raw/trips/trips_2025.parquet",
        "raw/trips/notes.txt",
        "raw/weather/2025/nested.csv",
        "raw/colleges/list.csv",
        "processed/trips/after_duplicates.pkl",
        "processed/colleges/after_duplicates.pkl",
        "processed/weather/raw_data.pkl",
        "tmp/scratch.csv",
        "temporary/.hidden",
        "code/module.pyc",
    ]
    paths = [
        f"site{site}/{relative_path}"
        for site in range(6)
        for relative_path in rng.sample(relative_paths, 16)
    ]
    sizes = [0, 50 * 2**20, 50 * 2**20 + 1, 500 * 2**20, 500 * 2**20 + 1]
    return [
        {
            "path": path,
            "size_bytes": rng.choice(sizes),
            "modified_at": rng.choice(_DST_TRANSITIONS),
        }
        for path in [*paths, "lonely", ".git/config"]
    ]
