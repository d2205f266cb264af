"""Entry points that run each operator on a directory of tables, with the signature ``(spark, data_dir)``.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``pages.parquet`` (page_id, url, html),
``labels.parquet`` (doc_id, toxic) and ``benchmark.parquet`` (item_id, text). The ``*_SQL`` constants are equivalent
DuckDB queries, used as reference implementations in tests.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm import (
    exact_dedup,
    language,
    licenses,
    main_text,
    packing,
    quality,
    search,
    sharding,
    toxicity,
)
from bidloom.llm.bpe import ByteBpeTokenizer
from bidloom.llm.jaccard import JaccardJoin
from bidloom.llm.selection import is_held_out
from bidloom.llm.substring_dedup import DeBruijnGraph
from bidloom.sources.scratch import create_scratch_folder

N_SHARDS = 16

_LOWERED_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_TEXT_SQL} AS normalised FROM documents)
WINDOW same AS (PARTITION BY normalised)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the ID retained from its group of exact duplicates."""
    decisions_df = exact_dedup.find_duplicates_in_files(
        spark, f"{data_dir}/documents.parquet"
    )
    return decisions_df.withColumnRenamed("digest", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    return quality.evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and of the decoded bytes."""
    return (
        ByteBpeTokenizer(spark)
        .round_trip(read_table(spark, data_dir).select("doc_id", "text"))
        .select(
            "doc_id",
            F.expr("octet_length(packed_ids) div 4").alias("n_tokens"),
            F.sha2("packed_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shuffled shards in a scratch directory and return each document's shard and slot."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharding.write_shards(read_table(spark, data_dir), path, N_SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT doc_id, unnest(list_distinct([array_to_string(words[i : i + 4], ' ')
                                         FOR i IN range(1, greatest(len(words) - 3, 2))])) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 4 * shared >= 3 * (a.n + b.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles, min(one) AS component_id, count(*) AS group_size
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the minimum ID in its connected component of near-duplicates."""
    groups_df = JaccardJoin(read_table(spark, data_dir)).groups()
    return groups_df.select("doc_id", "n_shingles", "component_id", "group_size")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir)
    model = language.train_language_id_model(docs.filter(~is_held_out()))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted_df = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_repeated_blocks")


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch and slot assigned to each BPE token sequence."""
    return packing.pack_batches(
        read_table(spark, data_dir), ByteBpeTokenizer(spark).count()
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and restriction score, with the positions of the three core notices."""
    core_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*licenses.CORE_NOTICES)
    )
    return licenses.scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(core_findings).cast("bigint").alias("n_base"),
        F.array_min(core_findings["word_no"]).alias("first_word"),
        F.array_max(core_findings["word_no"]).alias("last_word"),
        licenses.format_labels(core_findings).alias("base_labels"),
        "labels",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored_df = toxicity.score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        AS passage
    FROM words
), marked AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_copy
    FROM windows
), covered AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM marked
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that substring deduplication removes per document, with a digest of the remainder."""
    deduplicated_df = DeBruijnGraph(read_table(spark, data_dir)).deduplicate()
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"
BEST_MATCHES_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), postings AS (
    SELECT *, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
           10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // sum(tf) OVER () AS norm
    FROM counts, (SELECT count(DISTINCT doc_id) AS n_docs FROM counts)
), scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN postings USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search.search(
        search.build_index(read_table(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )
