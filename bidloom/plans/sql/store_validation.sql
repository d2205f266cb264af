WITH keyed AS (
    SELECT row_id, trimmed(source_website) AS source, trimmed(tender_id) AS id,
           trimmed(tender_value_rs) NOT IN ('', 'NA') AS has_value,
           trimmed(published_date) NOT IN ('', 'NA') AS has_published,
           trimmed(bid_submission_end_date) NOT IN ('', 'NA') AS has_deadline
    FROM tenders
), checked AS (
    SELECT row_id, [
        CASE WHEN id = '' THEN 'blank_id' END,
        CASE WHEN source = '' OR source NOT IN (SELECT source FROM sources) THEN 'unknown_source' END,
        CASE WHEN id <> '' AND source <> '' AND row_id > min(row_id) OVER (PARTITION BY source, id)
             THEN 'repeated_key' END,
        CASE WHEN tender_id IS NOT NULL AND has_value AND tender_value_rs IS NULL THEN 'bad_value' END,
        CASE WHEN tender_id IS NOT NULL AND has_published AND published_date IS NULL THEN 'bad_published' END,
        CASE WHEN tender_id IS NOT NULL AND has_deadline AND bid_submission_end_date IS NULL THEN 'bad_deadline' END,
        CASE WHEN bid_submission_end_date < published_date THEN 'closes_before_published' END,
        CASE WHEN bid_opening_date < bid_submission_end_date THEN 'opens_before_closing' END,
        CASE WHEN tender_value_rs > 0 AND emd_amount_rs > tender_value_rs THEN 'deposit_over_value' END
    ] AS problems
    FROM keyed LEFT JOIN typed_tenders USING (row_id)
)
SELECT * FROM (SELECT row_id, unnest(problems) AS problem FROM checked) WHERE problem IS NOT NULL
