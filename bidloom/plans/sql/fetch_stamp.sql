SELECT DISTINCT source, run_id, run_ts, strftime(run_ts, '%Y-%m-%d %H:%M UTC') AS fetch_date
FROM captures
