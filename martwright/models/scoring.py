"""Models for purchase propensity, refund risk and early customer value.

Each model uses a time-based split, training on earlier records and scoring later ones, so a scored
record's label cannot leak into any prediction.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import CENTS_TYPE, sum_or_zero
from martwright.functions.times import WEEK, seconds_between, within
from martwright.operators.joins import null_safe_join
from martwright.operators.picks import first_per_key
from martwright.plans.orders import (
    is_approved,
    usd_or_zero,
    get_approvals_with_refund_status,
)
from martwright.reports.acquisition import ENTRY_COLUMNS, purchased_in_first_week
from martwright.sources.scratch import materialize

VALUE_HORIZON_SECONDS = 2 * WEEK

_ORDER_FEATURES = (
    "product_name",
    "product_type",
    "order_country",
    "order_payment_method",
    "order_platform",
    "order_original_currency",
)


def with_predicted_probability(
    scoring_df: DataFrame,
    training_df: DataFrame,
    features: Sequence[str],
    label_column: str,
    output_column: str,
    prior_stddev: float = 0.5,
    hash_bits: int = 15,
) -> DataFrame:
    """Add the predicted probability of a binary label, using logistic regression on categorical features.

    Feature hashing avoids collecting a vocabulary, and a null or unseen value has no effect of its own.
    Identical training rows are first aggregated into one weighted row. ``prior_stddev`` is the prior standard deviation
    of a value's effect on the log-odds; it shrinks rare values toward the average and matters less with more data.
    """
    weighted_df = materialize(
        training_df.groupBy(
            *features, F.col(label_column).cast("double").alias("label")
        ).count()
    )
    num_examples, num_positives = weighted_df.agg(
        sum_or_zero("count"), sum_or_zero(F.col("count") * F.col("label"))
    ).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            output_column, F.lit((num_positives + 1) / (num_examples + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**hash_bits
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (num_examples * prior_stddev**2),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    predictions = regression.fit(hasher.transform(weighted_df)).transform(
        hasher.transform(scoring_df)
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def _is_outcome_known_by(
    start_column: str, horizon_seconds: int, cutoff_date: date
) -> Column:
    """Check whether a record's horizon ended, making its outcome known, before the start of ``cutoff_date``."""
    return within(start_column, before=cutoff_date - timedelta(seconds=horizon_seconds))


def purchase_propensity(users: DataFrame, score_from: date) -> DataFrame:
    """Predict the probability that a newly acquired user buys within a week, using only first-visit features."""
    labelled = users.withColumn("bought", purchased_in_first_week())
    dataset = materialize(
        labelled.select("user_id", "acquired_at", "bought", *ENTRY_COLUMNS)
    )
    scoring_df = dataset.filter(within("acquired_at", score_from))
    training_df = dataset.filter(_is_outcome_known_by("acquired_at", WEEK, score_from))
    return with_predicted_probability(
        scoring_df, training_df, ENTRY_COLUMNS, "bought", "score"
    ).drop(*ENTRY_COLUMNS)


def refund_risk(orders: DataFrame, score_from: date) -> DataFrame:
    """Predict each approved order's refund probability from product, country, platform, payment and price features."""
    features = (*_ORDER_FEATURES, "price_band")
    approvals = get_approvals_with_refund_status(orders).withColumn(
        "price_band", F.floor(F.log2("order_converted_amt")).cast("string")
    )
    dataset = materialize(
        approvals.select(
            "channel", "order_id", "order_created_at", "refunded", *features
        )
    )
    scoring_df = dataset.filter(within("order_created_at", score_from))
    training_df = dataset.filter(within("order_created_at", before=score_from))
    return with_predicted_probability(
        scoring_df, training_df, features, "refunded", "risk"
    ).drop("order_created_at", *features)


def compute_early_customer_value(orders: DataFrame) -> DataFrame:
    """Return each customer's first order and their total payments within ``VALUE_HORIZON_SECONDS`` of it."""
    paid_orders = orders.filter(is_approved()).dropna(
        subset=["order_id", "user_id", "order_created_at"]
    )
    paid_orders = materialize(
        paid_orders.select(
            "user_id",
            "order_created_at",
            "order_id",
            "channel",
            "product_name",
            usd_or_zero().alias("usd"),
        )
    )
    first_orders = first_per_key(
        paid_orders, ["user_id"], ["order_created_at", "order_id", "channel"]
    ).select(
        "user_id",
        F.col("order_created_at").alias("first_order_at"),
        "product_name",
        F.col("usd").alias("first_usd"),
    )
    in_horizon = (
        seconds_between("first_order_at", "order_created_at") < VALUE_HORIZON_SECONDS
    )
    return (
        null_safe_join(
            paid_orders.select("user_id", "order_created_at", "usd"),
            first_orders,
            ["user_id"],
            where=in_horizon,
        )
        .groupBy(*first_orders.columns)
        .agg(sum_or_zero("usd", CENTS_TYPE).alias("actual_usd"))
    )


def forecast_customer_value(orders: DataFrame, score_from: date) -> DataFrame:
    """Forecast each customer's total payments in their first two weeks from their first order.

    Renewals repeat the first price, so the model uses each product's median multiple of that price, or
    its median amount after a free first order. Medians minimise the absolute error and are robust to
    outliers. For a product without history, the forecast falls back to the first order's price.
    """
    customers = materialize(compute_early_customer_value(orders)).withColumn(
        "is_free", F.col("first_usd") <= 0
    )
    base_amount = F.when(F.col("is_free"), 1.0).otherwise(
        F.col("first_usd").cast("double")
    )
    offer_key = ["product_name", "is_free"]
    median_multiples = (
        customers.filter(
            _is_outcome_known_by("first_order_at", VALUE_HORIZON_SECONDS, score_from)
        )
        .groupBy(*offer_key)
        .agg(
            F.percentile_approx(F.col("actual_usd") / base_amount, 0.5).alias(
                "multiple"
            )
        )
    )
    predicted_usd = F.greatest(
        F.coalesce(F.col("multiple") * base_amount, F.col("first_usd").cast("double")),
        F.lit(0.0),
    )
    return null_safe_join(
        customers.filter(within("first_order_at", score_from)),
        median_multiples,
        offer_key,
        "left",
    ).select(
        "user_id", "first_order_at", "actual_usd", predicted_usd.alias("predicted_usd")
    )
