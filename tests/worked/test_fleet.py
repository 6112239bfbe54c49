from dockpulse.plans.fleet.search import nearest_stations, station_name_search
from dockpulse.plans.housekeeping.files import baseline_retention, dataset_staleness
from tests.worked.rows import MONDAY, at, add_row_ids, table

NETWORK = {
    "stations": table(
        "station_id name lat capacity area_id",
        ("a", "Park St", 0.0, None, 1),
        ("b", "Old PARK", 0.005, 20, 1),
        ("c", "Pier", 0.01, 20, 1),
        ("d", "Park Gate", 0.5, 20, 2),
        lon=0.0,
    ),
    "station_status": table(
        "station_id polled_at num_bikes_available num_docks_available",
        ("a", at(-1), 19, 1),
        ("a", at(0), 2, 18),
        ("b", at(0), 6, 2),
        ("c", at(0), 12, 0),
    ),
    "station_forecasts": table(
        "station_id forecast_time predicted_pickups predicted_dropoffs",
        ("a", at(1), 4.5, 0.0),
        ("b", at(1), 4.0, 4.0),
        ("c", at(1), 3.0, 4.0),
        ("c", at(2), 0.0, 6.5),
        issued_at=MONDAY,
    ),
}


def test_nearest_stations(run, expect):
    requests = table("request_id lat", (1, 0.02), (2, None), kind="nearest", lon=0.0)
    result = run(nearest_stations, rider_requests=requests, **NETWORK)
    station_ids_by_list = {"dropoff": "ba", "map": "cbad"}
    expected = (
        (1, name, *entry)
        for name, ids in station_ids_by_list.items()
        for entry in enumerate(ids, 1)
    )
    expect(result, "request_id list_name place station_id", *expected)


def test_station_name_search(run, expect):
    requests = table(
        "search_text", *zip(["pArk", "%", None, "park "]), kind="search", area_id=1
    )
    result = run(
        station_name_search,
        rider_requests=add_row_ids("request_id", requests),
        **NETWORK,
    )
    expect(result, "request_id place station_id", (1, 1, "b"), (1, 2, "a"), (4, 1, "a"))


def test_baseline_retention(run, expect):
    suffixes = [
        *(f"{version}.pkl" for version in range(5, 11)),
        "5_metadata.json",
        "x.pkl",
    ]
    files = [{"path": f"site/baselines/baseline_v{suffix}"} for suffix in suffixes]
    removed = run(baseline_retention, stored_files=files).filter("action = 'remove'")
    expect(
        removed,
        "version metadata_path",
        (5, "site/baselines/baseline_v5_metadata.json"),
    )


def test_dataset_staleness(run, expect):
    files = table(
        "path modified_at",
        ("site/raw/trips/trips_2025.parquet", at(1)),
        ("site/raw/trips/notes.txt", at(9)),
        ("site/processed/trips/after_duplicates.pkl", at(1)),
        ("site/raw/weather/daily.csv", at(2)),
        ("site/processed/weather/after_duplicates.pkl", at(1)),
        ("site/raw/colleges/old/list.csv", at(1)),
    )
    expect(
        run(dataset_staleness, stored_files=files),
        "dataset raw_files reason",
        ("colleges", 0, "no_raw_data"),
        ("trips", 1, "up_to_date"),
        ("weather", 1, "raw_updated"),
    )
