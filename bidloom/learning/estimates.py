"""Estimation of undisclosed tender values.

A buyer usually sets the deposit at a fixed fraction of the value, so when a deposit is present, the value
is derived from the ratio learnt for that buyer. The fallback is a regression on fee, duration, category
and the buyer's median tender value. All calculations are in log space because relative error is what matters.
"""

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.analytics.demand import disclosed_value
from bidloom.functions.text import name_key, trimmed
from bidloom.learning.splits import is_training_row, assign_split
from bidloom.operators.keyed import look_up
from bidloom.schema import RECORD_KEY
from bidloom.sources.scratch import materialise

# Limits target leakage: with fewer training rows, a buyer's median would mostly reflect the value being predicted.
MIN_BUYER_ROWS = 10
_FEATURE_COLUMNS = [
    "fee_band",
    "category",
    "tender_category",
    "has_duration",
    "log_duration",
    "buyer_size",
]
# Valid range of an amount field, in log space: from one paisa up to 16 digits.
_LOG_RANGE = (math.log(0.01), math.log(1e16))


def estimate_values(
    typed_records: DataFrame, min_buyer_rows: int = MIN_BUYER_ROWS
) -> DataFrame:
    """Return each record's ``split``, ``actual`` value and an ``estimate`` in rupees fitted on the training split.

    A buyer's median value is used as a feature only if the buyer has at least ``min_buyer_rows`` training rows.
    Other buyers default to the global median.
    """
    base_features = typed_records.select(
        "row_id",
        *RECORD_KEY,
        "tender_category",
        disclosed_value().alias("actual"),
        F.ln(disclosed_value()).alias("log_value"),
        F.ln("emd_amount_rs").alias("log_deposit"),
        name_key("organisation").alias("buyer"),
        trimmed("product_category").alias("category"),
        F.floor(2 * F.log1p("tender_fee_rs")).cast("string").alias("fee_band"),
        F.col("period_of_work_days").isNotNull().alias("has_duration"),
        F.zeroifnull(F.log1p("period_of_work_days")).alias("log_duration"),
    )
    examples = materialise(
        base_features.withColumn("split", assign_split("actual", "row_id")),
        "value-examples",
    )
    output_columns = ("row_id", *RECORD_KEY, "split", "actual")

    train_df = examples.filter(is_training_row())
    agg_exprs = (
        F.count("*").alias("n_rows"),
        _binned_median(F.col("log_value")).alias("usual_value"),
        _binned_median(F.col("log_value") - F.col("log_deposit")).alias(
            "usual_multiple"
        ),
    )
    global_stats = train_df.agg(*agg_exprs).first()
    if not global_stats.n_rows:
        return examples.selectExpr(*output_columns, "double(NULL) AS estimate")

    buyer_size = F.when(
        F.col("n_rows") >= min_buyer_rows,
        F.col("usual_value") - global_stats.usual_value,
    )
    buyer_stats = train_df.filter(F.col("buyer") != "").groupBy("buyer").agg(*agg_exprs)
    features_df = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=512
    ).transform(
        look_up(examples, buyer_stats, ["buyer"], "left").withColumn(
            "buyer_size", F.zeroifnull(buyer_size)
        )
    )
    deposit_estimate = F.col("log_deposit") + F.coalesce(
        "usual_multiple", F.lit(global_stats.usual_multiple)
    )
    log_estimate = F.coalesce(deposit_estimate, "prediction")
    clamped = F.least(
        F.greatest(log_estimate, F.lit(_LOG_RANGE[0])), F.lit(_LOG_RANGE[1])
    )
    # Round to 0.1% steps because the regression's least significant digits depend on summation order.
    estimate = F.exp(F.floor(clamped * 1000 + 0.5) / 1000)
    return _fit_and_predict(features_df).select(
        *output_columns, estimate.alias("estimate")
    )


def _binned_median(log_value: Column) -> Column:
    """Compute the median over 1% bins.

    The aggregation state is one count per bin, so it has at most a few thousand entries regardless of row count.
    """
    return F.median(F.floor(log_value * 100 + 0.5)) / 100


def _fit_and_predict(features_df: DataFrame) -> DataFrame:
    regression = LinearRegression(
        labelCol="log_value", solver="normal", regParam=1e-3, standardization=False
    )
    return regression.fit(features_df.filter(is_training_row())).transform(features_df)
