WITH elements AS (
    SELECT page_id, feed, branch_code, run_date, unnest(elements) AS element, unnest(range(len(elements))) AS place
    FROM ${parsed_pages}
    WHERE page_id IN (SELECT page_id FROM ${landing_page_audit} WHERE verdict = 'ok')
)
SELECT page_id, place::INT AS row_pos, feed, branch_code, run_date, json_extract_string(element, '$[*]') AS cells
FROM elements
