"""The train/test/unlabelled split shared by all models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEST_SPLIT_MODULUS = 5


def assign_split(label_col: str, key_col: str) -> Column:
    """Assign a split deterministically from the row key, so assignments stay stable as the table grows."""
    is_test = F.col(key_col) % _TEST_SPLIT_MODULUS == 0
    return (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )


def is_training_row() -> Column:
    return F.col("split") == "train"
