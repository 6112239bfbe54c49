-- Feed documents with their body as JSON, which is null unless the body is a whole object.
SELECT
    *,
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
FROM feed_documents
