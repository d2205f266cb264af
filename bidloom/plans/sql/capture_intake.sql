SELECT source, run_id, outcome, count(DISTINCT capture_id) AS n_captures, count(*) AS n_rows
FROM (
    SELECT source, run_id, capture_id,
           CASE WHEN base_url IS NULL THEN 'unknown_source'
                WHEN enabled IS false THEN 'disabled'
                WHEN page_kind NOT IN ('directory', 'listing', 'detail') THEN 'bad_kind'
                WHEN page_no < 1 THEN 'bad_page_no'
                WHEN trimmed(html) = '' THEN 'empty'
                WHEN capture_id IN (SELECT capture_id FROM current_pages) THEN 'accepted'
                ELSE 'superseded' END AS outcome
    FROM captures LEFT JOIN sources USING (source)
)
GROUP BY ALL
