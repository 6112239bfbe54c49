-- uses: readable_documents
WITH entries AS (
    SELECT
        *,
        generate_subscripts(json_extract(doc, '$.data.stations[*]'), 1) AS entry_no,
        unnest(json_extract(doc, '$.data.stations[*]')) AS entry
    FROM readable_documents
    WHERE feed = 'station_status'
)
SELECT
    document_id,
    entry_no::INT AS entry_no,
    area_id,
    make_timestamp((doc ->> 'last_updated')::BIGINT * 1000000) AS last_updated,
    entry ->> 'station_id' AS station_id,
    (entry ->> 'num_bikes_available')::INT AS num_bikes_available,
    (entry ->> 'num_docks_available')::INT AS num_docks_available,
    (entry ->> 'is_renting')::BOOLEAN AS is_renting,
    (entry ->> 'is_returning')::BOOLEAN AS is_returning
FROM entries
WHERE (entry ->> 'station_id') IS NOT NULL
