"""Entity resolution for buyers: map the spelling variants of an organisation to one canonical name.

Both public functions expect the store deduplicated by portal and ID, and operate on its distinct spellings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.analytics.graphs import find_roots
from bidloom.functions.arrays import nested_literal
from bidloom.functions.text import collapse_whitespace, name_key, words
from bidloom.operators.keyed import look_up
from bidloom.sources.scratch import materialise

# Common abbreviations in the names of public bodies.
ABBREVIATIONS = {
    "auth": "authority",
    "bd": "board",
    "corp": "corporation",
    "corpn": "corporation",
    "dept": "department",
    "deptt": "department",
    "dev": "development",
    "dist": "district",
    "distt": "district",
    "div": "division",
    "divn": "division",
    "engg": "engineering",
    "fedn": "federation",
    "govt": "government",
    "inst": "institute",
    "ltd": "limited",
    "mpl": "municipal",
    "natl": "national",
    "pwd": "public works department",
    "tech": "technology",
    "univ": "university",
}
# In shorter names, a one-letter difference is more likely a different buyer than a typo.
MIN_TYPO_MATCH_LENGTH = 8


def build_spelling_aliases(records: DataFrame) -> DataFrame:
    """Map each portal's spellings that differ only in case, spacing or punctuation to the most frequent variant."""
    key_cols = ("source_website", "name_key")
    counts = records.groupBy("source_website", "organisation").agg(
        F.count("*").alias("n_tenders")
    )
    spellings = counts.withColumn("name_key", name_key("organisation")).filter(
        F.col("name_key") != ""
    )
    canonical = spellings.groupBy(*key_cols).agg(
        _most_frequent_spelling("organisation").alias("canonical_name")
    )
    return look_up(spellings, canonical, key_cols).select(
        "source_website", "organisation", "name_key", "canonical_name", "n_tenders"
    )


def resolve_buyers(
    records: DataFrame, min_length: int = MIN_TYPO_MATCH_LENGTH
) -> DataFrame:
    """Resolve organisation spellings, including abbreviations and typos, to buyers across all portals.

    Returns one row per portal and spelling. ``buyer_id`` is the buyer's lowest ``row_id``, ``buyer_name`` is its
    most frequent spelling excluding typos, and ``match_kind`` describes how the row's spelling differs from that
    name. Normalised names shorter than ``min_length`` are excluded from typo matching.
    """
    spellings = materialise(_get_distinct_spellings(records), "spellings").filter(
        F.col("form") != ""
    )
    corrections = find_roots(
        _match_typos_to_canonical(spellings, min_length)
    ).selectExpr("node AS form", "root")
    resolved = look_up(spellings, corrections, ["form"], "left").withColumns(
        {
            "buyer": F.coalesce("root", "form"),
            "name": collapse_whitespace("organisation"),
        }
    )
    names = (
        resolved.filter(F.col("root").isNull())
        .groupBy("buyer", "name")
        .agg(F.sum("n_tenders").alias("n_tenders"))
    )
    buyers = (
        resolved.groupBy("buyer")
        .agg(
            F.min("first_row").alias("buyer_id"),
            F.sum("n_tenders").alias("buyer_tenders"),
            F.count_distinct("source_website").alias("buyer_portals"),
        )
        .join(
            names.groupBy("buyer").agg(
                _most_frequent_spelling("name").alias("buyer_name")
            ),
            "buyer",
        )
    )
    match_kind = (
        F.when(F.col("organisation") == F.col("buyer_name"), "exact")
        .when(name_key("organisation") == name_key("buyer_name"), "spelling")
        .when(F.col("root").isNull(), "abbreviation")
        .otherwise("typo")
    )
    return look_up(resolved, buyers, ["buyer"]).select(
        "source_website",
        "organisation",
        "buyer_id",
        "buyer_name",
        match_kind.alias("match_kind"),
        "n_tenders",
        "buyer_tenders",
        "buyer_portals",
    )


def _most_frequent_spelling(col_name: str) -> Column:
    return F.min(F.struct(-F.col("n_tenders"), col_name))[col_name]


def _get_distinct_spellings(records: DataFrame) -> DataFrame:
    """Return each portal's distinct spellings with their normalised ``form``.

    ``is_attested`` is true if any of the spelling's organisation chains starts with that form.
    """
    head_office = F.substring_index("organization_chain", "||", 1).alias("head_office")
    return (
        records.groupBy("source_website", "organisation", head_office)
        .agg(F.count("*").alias("n_tenders"), F.min("row_id").alias("first_row"))
        .withColumn("form", _normalise_buyer_name(F.col("organisation")))
        .groupBy("source_website", "organisation", "form")
        .agg(
            F.sum("n_tenders").alias("n_tenders"),
            F.min("first_row").alias("first_row"),
            F.bool_or(
                F.col("form") == _normalise_buyer_name(F.col("head_office"))
            ).alias("is_attested"),
        )
    )


def _normalise_buyer_name(name: Column) -> Column:
    """Expand abbreviations, normalise case, and strip whitespace and punctuation."""
    expansions = nested_literal(ABBREVIATIONS, "map<string, string>")
    without_ampersands = F.replace(name, F.lit("&"), F.lit(" and "))
    tokens = F.transform(
        words(without_ampersands), lambda word: F.coalesce(expansions[word], word)
    )
    return F.replace(F.array_join(tokens, ""), F.lit(" "))


def _match_typos_to_canonical(spellings: DataFrame, min_length: int) -> DataFrame:
    """Return ``(node, parent)`` edges from each misspelt form to the most frequent form one typo away.

    Uses symmetric-delete matching: two forms match if deleting at most one letter from each makes them equal,
    so each form is joined only to the top-ranked form for each of its deletion variants. Numbers must match
    exactly. A form that the portal lists first in the organisation chain is attested and never treated as a typo.
    """
    rank_key = F.struct(
        F.sum("n_tenders"), F.bool_or("is_attested").alias("is_attested"), "form"
    )
    forms = (
        spellings.filter(F.length("form") >= min_length)
        .groupBy("form")
        .agg(rank_key.alias("standing"))
    )
    deletion_variant = F.overlay("form", F.lit(""), "dropped", 1)
    variants = (
        forms.withColumn("numbers", F.regexp_extract_all("form", F.lit(r"\p{Nd}+"), 0))
        .withColumn("dropped", F.explode(F.sequence(F.lit(1), F.length("form") + 1)))
        .select(
            "form", "standing", F.xxhash64(deletion_variant, "numbers").alias("variant")
        )
    )
    best_per_variant = variants.groupBy("variant").agg(F.max("standing").alias("best"))
    return (
        look_up(
            variants.filter(~F.col("standing.is_attested")),
            best_per_variant,
            ["variant"],
        )
        .filter(F.col("best.form") != F.col("form"))
        .groupBy(F.col("form").alias("node"))
        .agg(F.max("best")["form"].alias("parent"))
    )
