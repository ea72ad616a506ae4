WITH delivered AS (SELECT *, count(*) AS deliveries FROM report_pages GROUP BY ALL),
-- DuckDB accepts a comma before a closing bracket, which standard JSON does not.
documents AS (
    SELECT *, regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
           CASE WHEN json_valid(body) AND NOT regexp_matches(skeleton, ',\s*[]}]') THEN body END AS document
    FROM delivered
)
SELECT * EXCLUDE (skeleton, document), coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(document, '$.aaData') = 'ARRAY' THEN json_extract(document, '$.aaData[*]') END AS elements
FROM documents
