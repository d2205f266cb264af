WITH monthly AS (
    SELECT source_website, date_trunc('month', fetch_date)::DATE AS month_start,
           count(*) AS n_tenders,
           list_sort(list(date_diff('minute', published_date, fetch_date) + 330)) AS lags,
           count(*) FILTER (bid_submission_end_date < fetch_date + INTERVAL 330 MINUTE) AS n_too_late
    FROM typed_tenders
    WHERE fetch_date IS NOT NULL AND published_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT source_website, month_start, n_tenders,
       lags[(n_tenders + 1) // 2] AS median_minutes,
       lags[(9 * n_tenders + 9) // 10] AS p90_minutes,
       lags[n_tenders] AS max_minutes,
       n_too_late
FROM monthly
