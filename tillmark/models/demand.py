"""Forecast next month's demand with a single regression pooled across all products.

Most products have too few sales to fit a per-product model. Pooling them lets the model learn how
to weight short-term against long-term history, and the log scale keeps best sellers from dominating.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.functions.windows import over
from tillmark.operators.calendars import Holdout
from tillmark.operators.forecast import MOVING_AVERAGE_WINDOW, trailing_sum_sql
from tillmark.plans.grouping import aggregate
from tillmark.plans.scratch import materialize

LOOKBACK_MONTHS = 24

# Histories too short for this many training months are left-padded with zero-sales months.
MIN_TRAINING_MONTHS = 12

# Shrinks the seasonal factor towards 1 for categories with little history.
SEASON_PRIOR = 20

SERIES_KEY = ["product_id", "category_id"]

_SERIES_WINDOW = over(SERIES_KEY, "month")


def _trailing_mean_sql(months: int) -> str:
    return f"(so_far - lag(so_far, {months}) {_SERIES_WINDOW}) / {months}"


# ``label`` is the month's log demand; ``so_far`` is its cumulative sum over all earlier months.
_FEATURES = {
    "last_month": f"lag(label) {_SERIES_WINDOW}",
    "last_year": f"lag(label, 12) {_SERIES_WINDOW}",
    "quarter_level": _trailing_mean_sql(3),
    "year_level": _trailing_mean_sql(12),
    "long_level": _trailing_mean_sql(LOOKBACK_MONTHS),
    "year_volume": f"log1p(greatest({trailing_sum_sql(12, SERIES_KEY)} / 12, 0))",
}


def learned_forecast(series: DataFrame, holdout: Holdout) -> DataFrame:
    """Fit the model and return (product_id, month, actual, baseline, forecast) for the test months.

    ``series`` must have no gaps per ``SERIES_KEY`` and start ``LOOKBACK_MONTHS`` before the first
    training month. To avoid leakage, the model and seasonal factors are fitted on training months
    only, and each month's features use only earlier months. ``baseline`` is the moving average.
    """
    examples = materialize(
        series.selectExpr("*", "log1p(greatest(actual, 0)) AS label")
        .selectExpr("*", f"sum(label) {_SERIES_WINDOW} - label AS so_far")
        .selectExpr(
            "*",
            *[f"{feature_sql} AS {name}" for name, feature_sql in _FEATURES.items()],
            f"{trailing_sum_sql(MOVING_AVERAGE_WINDOW, SERIES_KEY)} / {MOVING_AVERAGE_WINDOW} AS baseline",
            "xxhash64(category_id, month(month)) AS season",
        )
        .filter("long_level IS NOT NULL")
        .drop("so_far")
    )
    train_filter = f"month < DATE'{holdout.first}'"
    output_cols = ["product_id", "month", "actual", "baseline"]
    if examples.filter(train_filter).isEmpty():
        return examples.selectExpr(*output_cols, "greatest(baseline, 0) AS forecast")

    factor_sql = f"(sum(label) + {SEASON_PRIOR}) / (sum(year_level) + {SEASON_PRIOR})"
    seasonal_factors = materialize(
        aggregate(examples.filter(train_filter), ["season"], factor=factor_sql)
    )
    features = expr(f"array({', '.join(_FEATURES)}, year_level * coalesce(factor, 1))")
    vectors = examples.join(seasonal_factors, "season", "left").withColumn(
        "x", array_to_vector(features)
    )
    estimator = LinearRegression(featuresCol="x", solver="normal", regParam=1e-4)
    model = estimator.fit(vectors.filter(train_filter))
    forecast_sql = "expm1(greatest(prediction, 0)) AS forecast"
    return model.transform(vectors.filter(f"NOT {train_filter}")).selectExpr(
        *output_cols, forecast_sql
    )
