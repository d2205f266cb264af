SELECT source, tender_id, count(*) AS n_rows
FROM (SELECT trimmed(source_website) AS source, trimmed(tender_id) AS tender_id FROM tenders)
WHERE source <> '' AND tender_id <> ''
GROUP BY ALL
