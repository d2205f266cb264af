WITH monthly AS (
    SELECT source_website, trimmed(product_category) AS product_category,
           date_trunc('month', published_date)::DATE AS month_start,
           count(*) AS n_tenders,
           count(nullif(tender_value_rs, 0)) AS n_valued,
           coalesce(sum(tender_value_rs), 0)::DECIMAL(28, 2) AS total_value
    FROM typed_tenders
    WHERE published_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT this.*, coalesce(earlier.n_tenders, 0) AS previous_tenders
FROM monthly AS this
LEFT JOIN monthly AS earlier
       ON earlier.source_website = this.source_website AND earlier.product_category = this.product_category
      AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
