"""Classifier that separates block pages from content pages, trained on manually labelled pages.

The keyword flag misses rate-limit and expired-session pages and gives false positives on "robotics".
A bag-of-words model avoids both problems. Feature vectors are L2-normalised, so a single suspicious
word has a high weight on a nearly empty page and a low weight on a long one.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.text import is_blank
from bidloom.learning.splits import is_training_row, assign_split
from bidloom.operators.keyed import first_per_key
from bidloom.operators.pages import with_body_text
from bidloom.sources.scratch import materialise

_N_HASH_FEATURES = 2**14


def score_pages(captures: DataFrame, page_labels: DataFrame) -> DataFrame:
    """Return the ``label``, ``split`` and block-page ``score`` (0 to 1) of each successfully loaded page."""
    pages = with_body_text(
        captures.filter(~is_blank("html")).select("capture_id", "html")
    )
    tokenised = pages.select(
        "capture_id",
        F.regexp_extract_all("body_text", F.lit(r"[\p{L}\p{M}]+"), 0).alias("words"),
    )
    hashed = HashingTF(
        inputCol="words", outputCol="present", numFeatures=_N_HASH_FEATURES, binary=True
    ).transform(tokenised)
    vectors = (
        Normalizer(inputCol="present", outputCol="features")
        .transform(hashed)
        .select("capture_id", "features")
    )
    labelled = first_per_key(vectors, ["capture_id"], ["capture_id"]).join(
        page_labels.select("capture_id", F.col("is_blocked").alias("label")),
        "capture_id",
        "left",
    )
    examples = materialise(
        labelled.withColumn("split", assign_split("label", "capture_id")),
        "page-examples",
    )

    train_df = examples.filter(is_training_row()).select(
        "features", F.col("label").cast("double").alias("blocked")
    )
    blocked_rate = train_df.agg(F.zeroifnull(F.avg("blocked"))).first()[0]
    if blocked_rate in (0, 1):
        scored = examples.withColumn("score", F.lit(blocked_rate))
    else:
        model = LogisticRegression(
            labelCol="blocked", regParam=3e-4, standardization=False, maxIter=30
        ).fit(train_df)
        scored = model.transform(examples).withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )
    return scored.select(
        "capture_id",
        "split",
        "label",
        "score",
        (F.col("score") >= 0.5).alias("predicted"),
    )
