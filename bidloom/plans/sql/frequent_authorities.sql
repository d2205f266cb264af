SELECT authority, count(*) AS approx_tenders, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM (SELECT lower(single_spaced(authority_name)) AS authority FROM store_dedup)
WHERE authority NOT IN ('', 'na')
GROUP BY authority
QUALIFY approx_tenders * 200 >= n_total
