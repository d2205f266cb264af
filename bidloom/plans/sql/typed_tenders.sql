SELECT * EXCLUDE (n_copies, amount_shape, count_shape, date_shape) REPLACE (
    try_strptime(regexp_extract(trimmed(fetch_date), '^\d{4}-\d\d-\d\d \d\d:\d\d UTC$'), '%Y-%m-%d %H:%M UTC')
        AS fetch_date,
    try_cast(regexp_extract(replace(trimmed(tender_fee_rs), ',', ''), amount_shape) AS DECIMAL(18, 2))
        AS tender_fee_rs,
    try_cast(regexp_extract(replace(trimmed(emd_amount_rs), ',', ''), amount_shape) AS DECIMAL(18, 2))
        AS emd_amount_rs,
    try_cast(regexp_extract(replace(trimmed(tender_value_rs), ',', ''), amount_shape) AS DECIMAL(18, 2))
        AS tender_value_rs,
    try_cast(regexp_extract(replace(trimmed(tender_count), ',', ''), count_shape, 1) AS INTEGER)
        AS tender_count,
    try_cast(regexp_extract(replace(trimmed(bid_validity_days), ',', ''), count_shape, 1) AS INTEGER)
        AS bid_validity_days,
    try_cast(regexp_extract(replace(trimmed(period_of_work_days), ',', ''), count_shape, 1) AS INTEGER)
        AS period_of_work_days,
    try_strptime(regexp_extract(trimmed(pre_bid_meeting_date), date_shape), '%d-%b-%Y %I:%M %p')
        AS pre_bid_meeting_date,
    try_strptime(regexp_extract(trimmed(published_date), date_shape), '%d-%b-%Y %I:%M %p')
        AS published_date,
    try_strptime(regexp_extract(trimmed(bid_opening_date), date_shape), '%d-%b-%Y %I:%M %p')
        AS bid_opening_date,
    try_strptime(regexp_extract(trimmed(document_sale_start_date), date_shape), '%d-%b-%Y %I:%M %p')
        AS document_sale_start_date,
    try_strptime(regexp_extract(trimmed(document_sale_end_date), date_shape), '%d-%b-%Y %I:%M %p')
        AS document_sale_end_date,
    try_strptime(regexp_extract(trimmed(clarification_start_date), date_shape), '%d-%b-%Y %I:%M %p')
        AS clarification_start_date,
    try_strptime(regexp_extract(trimmed(clarification_end_date), date_shape), '%d-%b-%Y %I:%M %p')
        AS clarification_end_date,
    try_strptime(regexp_extract(trimmed(bid_submission_start_date), date_shape), '%d-%b-%Y %I:%M %p')
        AS bid_submission_start_date,
    try_strptime(regexp_extract(trimmed(bid_submission_end_date), date_shape), '%d-%b-%Y %I:%M %p')
        AS bid_submission_end_date
)
FROM (
    SELECT *,
           '^\d{1,16}(\.\d\d?)?$' AS amount_shape,
           '^(\d{1,9})( |$)' AS count_shape,
           '^\d\d-[A-Za-z]{3}-\d{4} (0[1-9]|1[0-2]):\d\d [AaPp][Mm]' AS date_shape
    FROM store_dedup
)
