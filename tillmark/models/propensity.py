"""Repeat-purchase propensity, predicted from order frequency and recency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from tillmark.operators.calendars import Holdout
from tillmark.plans.grouping import aggregate
from tillmark.plans.scratch import materialize

COMPANY_CUSTOMER_TYPE = "PJ"

# Lookback windows for order counts, in days before a cutoff.
RECENT_DAYS = (90, 180, 365, 730)

# Orders per day, smoothed by adding 90 days so that a recent first order does not inflate the rate.
_ORDER_RATE = "order_count / (days_since_first + 90)"

_FEATURES = (
    *[f"log1p(orders_{days}d)" for days in RECENT_DAYS],
    f"ln({_ORDER_RATE})",
    "log1p(days_since_last)",
    f"log1p({_ORDER_RATE} * days_since_last)",
    f"IF(person_type = '{COMPANY_CUSTOMER_TYPE}', 1D, 0D)",
)


def customer_snapshots(
    orders: DataFrame, cutoffs: Sequence[date], horizon_months: int
) -> DataFrame:
    """Return each existing customer's order features and repeat label as of each cutoff."""
    daily_orders = (
        aggregate(orders, ["customer_id", "date(placed_at) AS day"], orders="count(*)")
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .selectExpr("*", "datediff(cutoff, day) AS age")
    )
    snapshots = aggregate(
        daily_orders,
        ["customer_id", "cutoff"],
        order_count="sum(IF(age > 0, orders, 0))",
        days_since_last="min(IF(age > 0, age, NULL))",
        days_since_first="max(age)",
        **{
            f"orders_{n}d": f"sum(IF(age > 0 AND age <= {n}, orders, 0))"
            for n in RECENT_DAYS
        },
        ordered_again=f"bool_or(age <= 0 AND day < add_months(cutoff, {horizon_months}))",
    )
    return snapshots.filter("order_count > 0")


def predict_repeat_propensity(
    orders: DataFrame, customers: DataFrame, holdout: Holdout
) -> DataFrame:
    """Return each customer's ``probability`` of ordering in the holdout, with the actual outcome.

    A logistic regression is trained on two periods that end before the holdout: the most recent
    one, for the current state of the business, and the same season a year earlier.
    """
    train_cutoffs = {
        holdout.months_before(max(lag, holdout.length)) for lag in (holdout.length, 12)
    }
    snapshots = customer_snapshots(
        orders, [*sorted(train_cutoffs), holdout.first], holdout.length
    )
    customer_types = customers.selectExpr("id AS customer_id", "person_type")
    examples = materialize(
        snapshots.join(customer_types, "customer_id", "left")
    ).withColumns(
        {
            "features": array_to_vector(expr(f"array({', '.join(_FEATURES)})")),
            "label": expr("double(ordered_again)"),
        }
    )
    train_df = examples.filter(f"cutoff < DATE'{holdout.first}'")
    test_df = examples.filter(f"cutoff = DATE'{holdout.first}'")

    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(ordered_again)"
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(train_df)
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes; fall back to the Laplace-smoothed base rate.
        probability = lit((num_positives + 1) / (num_examples + 2))
    output_cols = "customer_id", "order_count", "days_since_last", "ordered_again"
    return test_df.select(*output_cols, probability.alias("probability"))
