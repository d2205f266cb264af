WITH records AS (
    SELECT *, regexp_extract_all(title || ' ' || work_description, '[\p{L}\p{M}\p{Nd}]+') AS words FROM store_dedup
), counts AS (
    SELECT row_id, length, lower(word) AS word, count(*) AS f
    FROM (SELECT row_id, len(words) AS length, unnest(words) AS word FROM records) GROUP BY ALL
), postings AS (
    SELECT row_id, word, count(*) OVER (PARTITION BY word) AS n,
           ln(1 + (n_records - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length)) AS part
    FROM counts, (SELECT count(*) AS n_records, avg(len(words)) AS mean_length FROM records)
), searches AS (
    SELECT DISTINCT search_text, lower(unnest(regexp_extract_all(search_text, '[\p{L}\p{M}\p{Nd}]+'))) AS word
    FROM (SELECT DISTINCT trimmed(sub_category) AS search_text FROM records) WHERE search_text NOT IN ('', 'NA')
), scores AS (
    SELECT search_text, row_id, sum(part) AS score FROM searches JOIN postings USING (word) GROUP BY ALL
)
SELECT search_text, row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, row_id DESC) AS rank_no,
       source_website, tender_id, title, score, count(*) OVER (PARTITION BY search_text) AS n_matches
FROM scores JOIN records USING (row_id) QUALIFY rank_no <= 10
