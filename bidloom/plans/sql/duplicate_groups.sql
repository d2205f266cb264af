WITH RECURSIVE records AS MATERIALIZED (
    SELECT row_id, source_website, tender_id,
           lower(single_spaced(tender_reference_number)) AS number, lower(single_spaced(title)) AS subject
    FROM store_dedup
), links AS (
    SELECT row_id, min(row_id) OVER (PARTITION BY tender_id) AS other FROM records
    UNION
    SELECT row_id, min(row_id) OVER (PARTITION BY number, subject)
    FROM records WHERE number NOT IN ('', 'na') AND subject NOT IN ('', 'na')
), both_ways AS (
    SELECT row_id, other FROM links UNION SELECT other, row_id FROM links
), reached AS (
    SELECT row_id, row_id AS origin FROM both_ways GROUP BY row_id HAVING min(other) = row_id
    UNION
    SELECT other, origin FROM reached JOIN both_ways USING (row_id) WHERE other > origin
)
SELECT row_id, source_website, tender_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       count(DISTINCT source_website) OVER (PARTITION BY group_id) AS n_portals
FROM records JOIN (SELECT row_id, min(origin) AS group_id FROM reached GROUP BY row_id) USING (row_id)
