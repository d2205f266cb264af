WITH sheets AS (
    SELECT sheet_id,
           [coalesce(cell, '') FOR cell IN coalesce(any_value(cells) FILTER (row_no = 1), [])] AS header,
           (SELECT list(header_text ORDER BY field_no) FROM record_fields) AS expected,
           count(*) FILTER (row_no > 1) AS n_data_rows
    FROM sheet_rows
    GROUP BY sheet_id
)
SELECT sheet_id,
       CASE WHEN header = expected THEN 'ok'
            WHEN list_sort(header) = list_sort(expected) THEN 'reordered'
            WHEN n_found = 0 THEN 'no_header'
            ELSE 'mismatch' END AS status,
       (len(list_distinct(expected)) - n_found)::INTEGER AS n_missing,
       (len(header) - n_found)::INTEGER AS n_extra,
       n_data_rows
FROM (SELECT *, len(list_intersect(header, expected)) AS n_found FROM sheets)
