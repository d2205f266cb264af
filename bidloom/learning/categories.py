"""Product category classifier trained on tender text.

Each word votes for the category it is most strongly associated with. Most words in a tender are place names and
boilerplate, so each vote is weighted by the square of the word's lift over the category's prior. The model is a
table with one row per word and is applied with a join, so it scales to any number of words and categories.
Weights are integers, so predictions do not depend on summation order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.text import trimmed, words
from bidloom.learning.splits import is_training_row, assign_split
from bidloom.operators.keyed import look_up
from bidloom.schema import RECORD_KEY
from bidloom.sources.scratch import materialise

# Additive smoothing: the pseudo-count added to each word, distributed according to the category priors.
SMOOTHING = 3
_VOTE_SCALE = 10**9


def predict_categories(records: DataFrame) -> DataFrame:
    """Return each record's ``label`` and ``split``, the category ``predicted`` from its text, and a ``confidence``.

    Confidence is the predicted category's share of the total vote weight. Records with no informative words fall
    back to the most frequent category.
    """
    category = trimmed("product_category")
    labelled = records.select(
        "row_id",
        *RECORD_KEY,
        F.when(~category.isin("", "NA"), category).alias("label"),
        F.array_distinct(
            words(F.concat_ws(" ", "title", "work_description", "tender_category"))
        ).alias("terms"),
    )
    examples = materialise(
        labelled.withColumn("split", assign_split("label", "row_id")),
        "category-examples",
    )
    output_columns = ("row_id", *RECORD_KEY, "split", "label")

    train_df = examples.filter(is_training_row())
    class_counts = train_df.groupBy("label").agg(F.count("*").alias("size"))
    n_train, majority_class = class_counts.agg(
        F.sum("size"), F.max(F.struct("size", "label"))
    ).first()
    if not n_train:
        return examples.selectExpr(
            *output_columns, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )

    word_weights = _compute_word_weights(
        train_df, class_counts.select("label", (F.col("size") / n_train).alias("prior"))
    )
    top_categories = (
        look_up(
            examples.select("row_id", F.explode("terms").alias("word")),
            word_weights,
            ["word"],
        )
        .groupBy("row_id", "category")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("row_id")
        .agg(
            F.max(F.struct("weight", "category")).alias("winner"),
            F.sum("weight").alias("all_votes"),
        )
    )
    return examples.join(top_categories, "row_id", "left").select(
        *output_columns,
        F.coalesce("winner.category", F.lit(majority_class.label)).alias("predicted"),
        F.coalesce(
            F.col("winner.weight") / F.col("all_votes"),
            F.lit(majority_class.size / n_train),
        ).alias("confidence"),
    )


def _compute_word_weights(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Return ``(word, category, weight)`` for each word that is more frequent in some category than overall."""
    counts = (
        train_df.select("label", F.explode("terms").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    prior, total = F.col("prior"), F.col("total")
    lift = F.try_divide(
        (F.col("count") - prior * total) / (total + SMOOTHING), 1 - prior
    )
    return (
        look_up(look_up(counts, priors, ["label"]), totals, ["word"])
        .groupBy("word")
        .agg(F.max(F.struct(lift.alias("lift"), "label")).alias("best"))
        .filter("best.lift > 0")
        .selectExpr(
            "word",
            "best.label AS category",
            f"ceil(pow(best.lift, 2) * {_VOTE_SCALE}) AS weight",
        )
    )
