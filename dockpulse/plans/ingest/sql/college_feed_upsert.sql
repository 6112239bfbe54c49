-- uses: readable_documents, stored_colleges
WITH fetched AS (
    SELECT
        fetched_at,
        document_id,
        generate_subscripts(json_extract(doc, '$.features[*]'), 1) AS entry_no,
        json_extract(unnest(json_extract(doc, '$.features[*]')), 'attributes') AS a
    FROM readable_documents
    WHERE feed = 'colleges'
),
candidates AS (
    SELECT *, NULL::BIGINT AS document_id, NULL::TIMESTAMP AS fetched_at, NULL::BIGINT AS entry_no
    FROM stored_colleges
    UNION ALL
    SELECT
        (a ->> 'OBJECTID')::BIGINT, (a ->> 'Ref_ID')::BIGINT, (a ->> 'ID1')::BIGINT,
        (a ->> 'SchoolId')::BIGINT, a ->> 'Name', a ->> 'Address', a ->> 'City',
        (a ->> 'Latitude')::DOUBLE, (a ->> 'Longitude')::DOUBLE, (a ->> 'X')::DOUBLE,
        (a ->> 'Y')::DOUBLE, (a ->> 'Cost')::DOUBLE, (a ->> 'NumStudent')::DOUBLE,
        (a ->> 'NumStudents13')::DOUBLE, (a ->> 'BackupPowe')::DOUBLE,
        document_id, fetched_at, entry_no
    FROM fetched
)
SELECT * EXCLUDE (fetched_at, entry_no)
FROM candidates
WHERE objectid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY objectid ORDER BY fetched_at DESC NULLS LAST, document_id DESC, entry_no DESC
) = 1
