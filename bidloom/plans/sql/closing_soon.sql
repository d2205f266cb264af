SELECT source_website, tender_id, organisation, title, product_category, tender_value_rs, emd_amount_rs,
       bid_submission_end_date, date_diff('minute', as_of, bid_submission_end_date) AS minutes_left
FROM (SELECT *, TIMESTAMP '2026-05-20 12:00:00' AS as_of FROM typed_tenders)
WHERE minutes_left BETWEEN 1 AND 7 * 24 * 60 AND (published_date IS NULL OR published_date <= as_of)
