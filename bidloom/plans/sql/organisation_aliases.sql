WITH spellings AS (
    SELECT source_website, organisation,
           regexp_replace(lower(organisation), '[^\p{L}\p{M}\p{Nd}]', '', 'g') AS name_key,
           count(*) AS n_tenders
    FROM store_dedup
    GROUP BY 1, 2
)
SELECT source_website, organisation, name_key,
       first_value(organisation) OVER (PARTITION BY source_website, name_key ORDER BY n_tenders DESC, organisation)
           AS canonical_name,
       n_tenders
FROM spellings
WHERE name_key <> ''
