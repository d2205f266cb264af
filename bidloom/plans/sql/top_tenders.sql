SELECT source_website, organisation,
       (row_number() OVER (buyer ORDER BY tender_value_rs DESC, row_id))::INTEGER AS rank_no,
       tender_id, title, tender_value_rs,
       tender_value_rs::DOUBLE / (sum(tender_value_rs) OVER buyer)::DOUBLE AS value_share
FROM (SELECT * REPLACE (trimmed(organisation) AS organisation) FROM typed_tenders)
WHERE tender_value_rs > 0 AND organisation <> ''
WINDOW buyer AS (PARTITION BY source_website, organisation)
QUALIFY rank_no <= 3
