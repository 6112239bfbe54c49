-- uses: readable_documents
WITH listed AS (
    SELECT
        document_id,
        entry.key AS feature,
        coalesce((entry.value ->> 'drift_detected')::BOOLEAN, false) AS drift_detected,
        coalesce((entry.value ->> 'drift_score')::DOUBLE, 0) AS drift_score,
        coalesce(entry.value ->> 'stattest_name', '') AS test_name,
        coalesce((entry.value ->> 'stattest_threshold')::DOUBLE, 0) AS threshold
    FROM (
        SELECT
            document_id,
            unnest(map_entries(
                json_extract(doc, '$.data_drift.feature_details')::MAP(VARCHAR, JSON)
            )) AS entry
        FROM readable_documents
        WHERE feed = 'drift_report'
    )
)
SELECT
    *,
    row_number() OVER (PARTITION BY document_id ORDER BY drift_score DESC, feature)::INT AS place
FROM listed
