"""Raw JSON documents as fetched: station status polls, college lists and drift reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.parsing import parse_json_object

# The fields that are read from each feed. Switches come as booleans or numbers, hence as text.
FEED_SCHEMAS = {
    "station_status": """
        last_updated BIGINT,
        data STRUCT<stations ARRAY<STRUCT<
            station_id STRING, num_bikes_available INT, num_docks_available INT,
            is_renting STRING, is_returning STRING>>>""",
    "colleges": """
        features ARRAY<STRUCT<attributes STRUCT<
            OBJECTID BIGINT, Ref_ID BIGINT, ID1 BIGINT, SchoolId BIGINT, Name STRING,
            Address STRING, City STRING, Latitude DOUBLE, Longitude DOUBLE, X DOUBLE, Y DOUBLE,
            Cost DOUBLE, NumStudent DOUBLE, NumStudents13 DOUBLE, BackupPowe DOUBLE>>>""",
    "drift_report": """
        report_date STRING, overall_status STRING, recommended_action STRING, alerts ARRAY<STRING>,
        context STRUCT<demo_mode BOOLEAN, drift_injected BOOLEAN>,
        prediction_drift STRUCT<drift_detected BOOLEAN>,
        data_drift STRUCT<
            drift_share DOUBLE, n_drifted_features INT,
            feature_details MAP<STRING, STRUCT<
                drift_detected BOOLEAN, drift_score DOUBLE, stattest_name STRING,
                stattest_threshold DOUBLE>>>""",
}


def filter_by_feed(documents: DataFrame, feed: str) -> DataFrame:
    """The documents of one feed."""
    return documents.filter(F.col("feed") == feed)


def parse_feed(documents: DataFrame, feed: str) -> DataFrame:
    """One feed's documents with ``body`` parsed; it is null unless it is a whole JSON object."""
    # As the output of a generator the body is parsed once, not again inside each later filter.
    parsed = F.explode(F.array(parse_json_object("body", FEED_SCHEMAS[feed])))
    others = [name for name in documents.columns if name != "body"]
    return filter_by_feed(documents, feed).select(*others, parsed.alias("body"))
