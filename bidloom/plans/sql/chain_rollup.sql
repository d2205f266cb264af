WITH chains AS (
    SELECT source_website, nullif(tender_value_rs, 0) AS amount,
           [trimmed(office) FOR office IN string_split(organization_chain, '||') IF trimmed(office) <> ''] AS offices
    FROM typed_tenders
), levels AS (
    SELECT *, unnest(generate_series(1, greatest(len(offices), 1))) AS level FROM chains
)
SELECT source_website, coalesce(array_to_string(offices[1:level], '||'), '') AS chain_path, level::INTEGER AS depth,
       count(*) AS n_tenders,
       count(*) FILTER (level >= len(offices)) AS n_own,
       count(amount) AS n_valued,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_value
FROM levels
GROUP BY 1, 2, 3
