SELECT DISTINCT capture_id, source, run_id, page_kind, url, page_no
FROM captures JOIN sources USING (source)
WHERE enabled IS NOT false
