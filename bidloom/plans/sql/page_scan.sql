SELECT source, run_id, page_kind,
       count(*) AS n_rows,
       count(*) FILTER (trimmed(html) = '') AS n_failed,
       sum(strlen(html))::BIGINT AS html_bytes,
       min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched
FROM captures
GROUP BY ALL
