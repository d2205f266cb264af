SELECT source, run_id, page_kind, url, page_no, template, capture_id, run_ts, fetched_at,
       length(html)::INTEGER AS html_chars
FROM captures JOIN sources USING (source)
WHERE enabled IS NOT false AND page_kind IN ('directory', 'listing', 'detail') AND page_no >= 1 AND trimmed(html) <> ''
QUALIFY row_number() OVER (PARTITION BY source, run_id, page_kind, url, page_no
                           ORDER BY fetched_at DESC, capture_id DESC) = 1
