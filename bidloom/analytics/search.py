"""Keyword search over tender records, ranked by BM25."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.text import words
from bidloom.operators.keyed import top_n_per_key, look_up, prefilter_by_keys
from bidloom.schema import RECORD_KEY
from bidloom.sources.scratch import materialise

# Round scores to this many decimals for ranking, so floating-point summation order cannot affect the rank.
_RANK_DECIMALS = 6


def search_tenders(
    records: DataFrame,
    queries: DataFrame,
    limit: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top ``limit`` records for each distinct ``search_text``, scored on title and work description.

    A record matches if it contains any query term, and ``n_matches`` counts all matching records. Ties are broken
    by highest ``row_id``. Only the postings for query terms are shuffled, and queries that differ only in case,
    word order or punctuation are scored once.
    """
    parsed_queries = queries.select(
        "search_text",
        F.array_sort(F.array_distinct(words("search_text"))).alias("wording"),
    )
    canonical_queries = parsed_queries.groupBy("wording").agg(
        F.min("search_text").alias("leader")
    )
    parsed_queries = materialise(
        parsed_queries.distinct().join(canonical_queries, "wording"), "searches"
    )
    query_terms = parsed_queries.filter("search_text = leader").select(
        "leader", F.explode("wording").alias("word")
    )

    text = F.concat_ws(" ", "title", "work_description")
    tenders = materialise(
        records.select("row_id", *RECORD_KEY, "title", words(text).alias("words")),
        "tender-words",
    )
    n_records, avg_doc_length = tenders.agg(
        F.count("*"), F.avg(F.size("words"))
    ).first()
    occurrences = tenders.select(
        "row_id", "words", F.size("words").alias("length")
    ).select("row_id", "length", F.explode("words").alias("word"))
    term_freq = F.count("*")
    tf_weight = (
        (k1 + 1)
        * term_freq
        / (
            term_freq
            + k1 * (1 - b + b * F.col("length") / F.lit(avg_doc_length or 1.0))
        )
    )
    postings = prefilter_by_keys(occurrences, query_terms, ["word"]).groupBy(
        "word", "row_id", "length"
    )
    postings = materialise(postings.agg(tf_weight.alias("impact")), "postings")

    doc_freq = F.count("*")
    idf_weights = postings.groupBy("word").agg(
        F.ln(1 + (n_records - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight")
    )
    scores = (
        look_up(postings, query_terms.join(idf_weights, "word"), ["word"])
        .groupBy("leader", "row_id")
        .agg(F.sum(F.col("weight") * F.col("impact")).alias("score"))
    )
    order_by = [F.round("score", _RANK_DECIMALS).desc(), F.desc("row_id")]
    return (
        top_n_per_key(scores, ["leader"], order_by, limit, "rank_no")
        .join(
            scores.groupBy("leader").agg(F.count("score").alias("n_matches")), "leader"
        )
        .join(parsed_queries, "leader")
        .join(tenders, "row_id")
        .select("search_text", "rank_no", *RECORD_KEY, "title", "score", "n_matches")
    )
