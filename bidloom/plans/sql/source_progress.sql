WITH latest AS (
    SELECT * FROM progress QUALIFY row_number() OVER (PARTITION BY source ORDER BY batch_id DESC) = 1
)
SELECT source,
       coalesce(try_cast(regexp_extract(trimmed(latest.next_org_index), '^[0-9]{1,18}$') AS BIGINT), 0) AS next_org_index,
       coalesce(CASE WHEN latest.next_org_index <> '' THEN latest.last_org_name END, '') AS last_org_name,
       coalesce(latest.last_run, '') AS last_run
FROM sources LEFT JOIN latest USING (source)
