-- uses: readable_documents
SELECT
    area_id,
    row_number() OVER (PARTITION BY area_id ORDER BY fetched_at DESC, document_id DESC)::INT
        AS recency,
    document_id,
    doc ->> 'report_date' AS report_date,
    doc ->> 'overall_status' AS status,
    coalesce((doc ->> '$.data_drift.drift_share')::DOUBLE, 0) AS drift_share,
    coalesce((doc ->> '$.data_drift.n_drifted_features')::INT, 0) AS drifted_features,
    coalesce((doc ->> '$.prediction_drift.drift_detected')::BOOLEAN, false) AS prediction_drift,
    coalesce(json_array_length(doc, '$.alerts'), 0)::INT AS alert_count
FROM readable_documents
WHERE feed = 'drift_report'
QUALIFY recency <= 30 AND doc IS NOT NULL
