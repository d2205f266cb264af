"""Detect refloated (reissued) tenders: titles with Jaccard similarity >= 0.8 to an earlier one from the same buyer.

The search is exact. Two word sets with c shared and d unshared words meet the threshold if and only if
c >= 4 d, so a title of n words has at most n // 5 words that are missing from any match.

* A short title has few subsets that omit at most that many words. Similar titles share one of these subsets,
  so aggregating by subset finds each title's earliest match without generating candidate pairs.
* A long title has too many subsets, so prefix filtering is used: it is compared with titles that share two of its
  rarest words, as every match must (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Skewed keys,
  where many titles share the same two words, are repeatedly split by the next shared word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.arrays import struct_of
from bidloom.functions.text import trimmed, words
from bidloom.operators.keyed import first_per_key, look_up
from bidloom.schema import RECORD_KEY
from bidloom.sources.scratch import materialise

MIN_TITLE_WORDS = 4
_MIN_SHARED_TO_UNSHARED_RATIO = 4
# Up to this length, at most two of a title's words can be missing from a match, giving at most 106 subsets.
_MAX_SHORT_TITLE_WORDS = 14
_MIN_LONG_TITLE_MATCH_WORDS = 12
_N_PARITY_WORDS = 4
# Shuffling one more key costs about as much as this many comparisons inside a join.
_COMPARISONS_PER_KEY = 100
_TITLES_PER_PART = 2048


def find_earlier_attempts(records: DataFrame) -> DataFrame:
    """Match each record to an earlier one with the same portal and organisation and a similar title, if any exists."""
    tokenised = records.select(
        "row_id",
        *RECORD_KEY,
        trimmed("organisation").alias("organisation"),
        F.sort_array(F.array_distinct(words("title"))).alias("words"),
    )
    titles = materialise(tokenised, "title-words").filter(
        (F.col("organisation") != "") & (F.size("words") >= MIN_TITLE_WORDS)
    )
    n_words = F.size("words")
    matches = _match_by_common_subset(titles.filter(n_words <= _MAX_SHORT_TITLE_WORDS))
    if not titles.filter(n_words > _MAX_SHORT_TITLE_WORDS).isEmpty():
        matches = matches.union(
            _match_by_prefix_filter(
                titles.filter(n_words >= _MIN_LONG_TITLE_MATCH_WORDS)
            )
        )
    earliest = matches.groupBy("row_id").agg(F.min("earlier").alias("earlier"))
    return _similar(earliest, titles).select(*RECORD_KEY, "earlier_id", "similarity")


def _match_by_common_subset(titles: DataFrame) -> DataFrame:
    """Return ``(row_id, earlier)`` for titles that share a word subset, keyed by the XOR of its word hashes."""
    hashes = F.col("hashes")
    title_hash = F.col("whole")
    hashed = titles.select("row_id", F.transform("words", _word_hash).alias("hashes"))
    pair_hashes = F.when(
        F.size(hashes) >= 2 * (_MIN_SHARED_TO_UNSHARED_RATIO + 1),
        F.flatten(_pair_hashes(hashes)),
    )
    omitted_hashes = F.array(F.array(F.lit(0).cast("bigint")), hashes, pair_hashes)
    subsets = (
        hashed.withColumn(
            "whole",
            F.aggregate(
                hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
            ),
        )
        .select(
            "row_id",
            title_hash,
            F.size(hashes).alias("n_words"),
            F.posexplode(omitted_hashes).alias("n_lacking", "choices"),
        )
        .withColumn(
            "slack",
            F.floor(
                (F.col("n_words") - F.col("n_lacking")) / _MIN_SHARED_TO_UNSHARED_RATIO
            )
            - F.col("n_lacking"),
        )
        .filter(F.col("slack") >= 0)
        .select(
            "row_id",
            title_hash,
            "n_lacking",
            "slack",
            F.explode("choices").alias("lacked"),
        )
        .select(
            "row_id",
            "n_lacking",
            "slack",
            title_hash.bitwiseXOR(F.col("lacked")).alias("subset"),
        )
    )
    # ``slack`` is how many words a match may have outside the subset, so keep the earliest title for each slack value.
    earliest = F.array(
        *(
            F.min(F.when(F.col("n_lacking") <= slack, F.col("row_id")))
            for slack in range(3)
        )
    )
    shared_subsets = (
        subsets.groupBy("subset")
        .agg(earliest.alias("earliest"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    return (
        look_up(subsets, shared_subsets, ["subset"])
        .select(
            "row_id",
            F.col("earliest")[F.least("slack", F.lit(2)).cast("int")].alias("earlier"),
        )
        .filter(F.col("earlier") < F.col("row_id"))
    )


def _match_by_prefix_filter(titles: DataFrame) -> DataFrame:
    """Return ``(row_id, earlier)`` for similar titles of any length, using prefix filtering.

    Each join key encodes the rarest words that a title may share with a match. A title is first compared only with
    the earliest title for each of its keys, which resolves clusters of near-duplicates in linear time. Only titles
    that remain unmatched are then compared with the other distinct titles that share a key.
    """
    occurrences = titles.select(
        "row_id", F.explode(F.transform("words", _word_hash)).alias("word")
    )
    ranked_titles = materialise(
        look_up(occurrences, occurrences.groupBy("word").count(), ["word"])
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "rarest_first"
            ),
            F.count("*").cast("int").alias("n_words"),
            F.bit_xor("word").alias("whole"),
            F.array(
                *(F.bit_xor(_parity_bit_mask(part)) for part in range(_N_PARITY_WORDS))
            ).alias("parities"),
        ),
        "title-ranks",
    )
    distinct_titles = first_per_key(ranked_titles, ["whole"], ["row_id"])
    duplicates = look_up(
        ranked_titles,
        distinct_titles.selectExpr("whole", "row_id AS earlier"),
        ["whole"],
    ).filter("earlier < row_id")
    empty_keys = distinct_titles.selectExpr(
        "* EXCEPT (whole)", "0L AS key", "0 AS n_used", "0 AS n_skipped"
    )
    keys = materialise(
        _extend_keys(_extend_keys(empty_keys)).drop("rarest_first"), "title-keys"
    )
    initial_matches = materialise(
        _meet(keys, first_per_key(keys, ["key"], ["row_id"]), ["key"], titles),
        "settled",
    )

    matched_ids = initial_matches.select(
        "row_id", F.lit(False).alias("is_open")
    ).distinct()
    keys = _refine_skewed_keys(
        keys.join(matched_ids, "row_id", "left").fillna(True, "is_open"), ranked_titles
    )
    n_salts = F.ceil(F.col("n_titles") / _TITLES_PER_PART)
    probes = keys.filter("is_open").withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    candidates = keys.withColumn("part", F.pmod(F.xxhash64("row_id"), n_salts))
    return (
        duplicates.select(initial_matches.columns)
        .union(initial_matches)
        .union(_meet(probes, candidates, ["key", "part"], titles))
    )


def _n_candidate_words() -> Column:
    """Return the number of candidates for the next shared word: the title's remaining skip budget plus one."""
    return (
        F.floor(F.col("n_words") / (_MIN_SHARED_TO_UNSHARED_RATIO + 1)).cast("int")
        - F.col("n_skipped")
        + 1
    )


def _extend_keys(keys: DataFrame) -> DataFrame:
    """Explode each key into one longer key per candidate for the next shared word."""
    candidate_words = F.slice(
        "rarest_first", F.col("n_used") + F.col("n_skipped") + 1, _n_candidate_words()
    )
    return keys.select(
        "*", F.posexplode(candidate_words).alias("passed", "word")
    ).selectExpr(
        "* EXCEPT (key, n_used, n_skipped, passed, word)",
        "key ^ word AS key",
        "n_used + 1 AS n_used",
        "n_skipped + passed AS n_skipped",
    )


def _refine_skewed_keys(keys: DataFrame, ranked_titles: DataFrame) -> DataFrame:
    """Return the keys that an unmatched title shares with others, with ``n_titles``, extending any skewed keys.

    Similar titles still share a key afterwards. A key is extended again only if the last word at least halved its
    title count, so the number of iterations is logarithmic.
    """
    must_share_more = (_MIN_SHARED_TO_UNSHARED_RATIO + 1) * F.col(
        "n_used"
    ) < _MIN_SHARED_TO_UNSHARED_RATIO * F.col("n_words")
    is_skewed = (
        F.bool_and(must_share_more)
        & (F.count_if("is_open") > _COMPARISONS_PER_KEY * F.avg(_n_candidate_words()))
        & F.coalesce(2 * F.count("*") <= F.max("n_titles"), F.lit(True))
    )
    agg_exprs = (
        F.count("*").alias("n_titles"),
        F.bool_or("is_open").alias("is_wanted"),
        is_skewed.alias("is_crowded"),
    )
    keys = keys.withColumn("n_titles", F.lit(None).cast("bigint"))
    refined_batches = []
    while True:
        key_stats = (
            keys.groupBy("key")
            .agg(*agg_exprs)
            .filter("is_wanted AND n_titles > 1")
            .drop("is_wanted")
        )
        keys = materialise(
            look_up(keys.drop("n_titles"), key_stats, ["key"]), "title-keys"
        )
        refined_batches.append(keys.filter("NOT is_crowded"))
        skewed_keys = keys.filter("is_crowded").drop("is_crowded")
        if skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, refined_batches)
        keys = _extend_keys(
            skewed_keys.join(ranked_titles.select("row_id", "rarest_first"), "row_id")
        ).drop("rarest_first")


def _meet(
    probes: DataFrame, partners: DataFrame, on: list[str], titles: DataFrame
) -> DataFrame:
    """Join ``probes`` to ``partners`` and return the ``(row_id, earlier)`` pairs with similar titles."""
    # If a key holds two titles' rarest shared words, the words it skipped are unshared. Each unshared word
    # requires 4 shared words in both titles, so the pair's ``spare`` values must sum to at least 0.
    spare = F.col("n_words") - (2 * _MIN_SHARED_TO_UNSHARED_RATIO + 1) * F.col(
        "n_skipped"
    )
    signature = struct_of(
        spare=spare, n_words=F.col("n_words"), parities=F.col("parities")
    )
    left, right = F.col("own"), F.col("other")
    # Each word flips one bit of ``parities``, so the Hamming distance is a lower bound on the unshared word count.
    parity_diffs = (
        left["parities"][part].bitwiseXOR(right["parities"][part])
        for part in range(_N_PARITY_WORDS)
    )
    min_unshared = sum(map(F.bit_count, parity_diffs))
    is_candidate = (
        (F.col("earlier") < F.col("row_id"))
        & (left["spare"] + right["spare"] >= 0)
        & (
            (2 * _MIN_SHARED_TO_UNSHARED_RATIO + 1) * min_unshared
            <= left["n_words"] + right["n_words"]
        )
    )
    partners = partners.select(
        *on, F.col("row_id").alias("earlier"), signature.alias("other")
    )
    joined = look_up(probes.select(*on, "row_id", signature.alias("own")), partners, on)
    return _similar(
        joined.filter(is_candidate).select("row_id", "earlier").distinct(), titles
    ).select("row_id", "earlier")


def _similar(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Keep the ``(row_id, earlier)`` pairs with the same buyer and similar titles, adding the exact ``similarity``."""
    buyer_key = ["source_website", "organisation"]
    earlier_titles = titles.withColumnsRenamed(
        {"row_id": "earlier", "tender_id": "earlier_id", "words": "earlier_words"}
    )
    joined = look_up(
        pairs.join(titles, "row_id"), earlier_titles, ["earlier", *buyer_key]
    )
    n_shared = F.size(F.array_intersect("words", "earlier_words"))
    n_union = F.size("words") + F.size("earlier_words") - n_shared
    is_similar = n_shared >= _MIN_SHARED_TO_UNSHARED_RATIO * (n_union - n_shared)
    return joined.filter(is_similar).withColumn("similarity", n_shared / n_union)


def _word_hash(word: Column) -> Column:
    """Hash a word together with its buyer, so that titles from different buyers do not share join keys."""
    return F.xxhash64("source_website", "organisation", word)


def _parity_bit_mask(part: int) -> Column:
    """Return the mask of the bit that the hashed ``word`` flips in ``parities[part]``, or 0 if it flips none."""
    return F.expr(
        f"shiftleft(bigint(pmod(word >> 6, {_N_PARITY_WORDS}) = {part}), int(word & 63))"
    )


def _pair_hashes(hashes: Column) -> Column:
    """Return, for each of a title's word hashes, its XOR with every preceding hash."""

    def xor_with_preceding(current: Column, index: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, index), lambda other: current.bitwiseXOR(other)
        )

    return F.transform(hashes, xor_with_preceding)
