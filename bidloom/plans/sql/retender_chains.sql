WITH RECURSIVE records AS MATERIALIZED (
    SELECT row_id, source_website, tender_id,
           regexp_extract_all(work_description, '\p{Nd}{4}_[A-Z0-9]+_\p{Nd}+_\p{Nd}+') AS quoted
    FROM store_dedup
), parents AS (
    SELECT quoting.row_id, max(earlier.row_id) AS parent_row, arg_max(earlier.tender_id, earlier.row_id) AS parent_id
    FROM (SELECT row_id, source_website, unnest(quoted) AS tender_id FROM records) AS quoting
    JOIN records AS earlier USING (source_website, tender_id)
    WHERE earlier.row_id < quoting.row_id
    GROUP BY 1
), descent AS (
    SELECT row_id, tender_id AS root_id, 0 AS depth FROM records ANTI JOIN parents USING (row_id)
    UNION ALL
    SELECT parents.row_id, root_id, depth + 1 FROM descent JOIN parents ON parent_row = descent.row_id
)
SELECT source_website, tender_id, parent_id, root_id, depth,
       count(*) OVER (PARTITION BY source_website, root_id) AS family_size
FROM records JOIN descent USING (row_id) LEFT JOIN parents USING (row_id)
