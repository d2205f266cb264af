WITH parts AS (
    SELECT *,
           CASE WHEN is_versioned THEN regexp_replace(tender_id, '_\d+$', '') ELSE tender_id END AS stem,
           CASE WHEN is_versioned THEN split_part(tender_id, '_', 4)::INTEGER ELSE 0 END AS version_no
    FROM (SELECT *, regexp_full_match(tender_id, '\d{4}_[A-Z0-9]+_\d+_\d{1,9}') AS is_versioned FROM store_dedup)
)
SELECT source_website, stem, version_no, tender_id, title, bid_submission_end_date,
       count(*) OVER (PARTITION BY source_website, stem) AS n_versions
FROM parts
QUALIFY row_number() OVER (PARTITION BY source_website, stem ORDER BY version_no DESC, row_id DESC) = 1
