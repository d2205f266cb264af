SELECT row_id,
       coalesce(COLUMNS(* EXCLUDE (row_id)), ''),
       count(*) OVER (PARTITION BY source_website, tender_id) AS n_copies
FROM (SELECT * REPLACE (trimmed(source_website) AS source_website, trimmed(tender_id) AS tender_id) FROM tenders)
WHERE source_website <> '' AND tender_id <> ''
QUALIFY row_number() OVER (PARTITION BY source_website, tender_id ORDER BY row_id) = 1
