"""Loyal customer identification and purchase analysis.

A loyal customer buys across nearly all categories and has one of the highest average tickets.
``lines`` is any DataFrame with ``customer_id``, ``category_id`` and, where needed, ``units``:
either order lines or their per-customer aggregate from ``category_mix``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from tillmark.functions.dates import month_start
from tillmark.functions.numbers import MONEY_SUM, mean_amount, money_sum, ratio
from tillmark.functions.windows import over
from tillmark.operators.calendars import Calendar, date_bounds, fill_gaps
from tillmark.operators.lines import with_category_name
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import count_by_key, splittable
from tillmark.plans.literal import collect_bounded, materialize_local
from tillmark.plans.ranking import with_row_number, top_k
from tillmark.plans.scratch import materialize

MIN_CATEGORIES = 13
LOYAL_COUNT = 10

# Cosine similarities within this tolerance are treated as equal.
COSINE_TOLERANCE = 1e-12

CUSTOMER_KEY = ["customer_id"]


def _top_k_by_avg_ticket(metrics: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    return top_k(metrics, k, [desc("avg_ticket"), "customer_id"], keys)


def customer_spend(orders: DataFrame, keys: Sequence[str] = CUSTOMER_KEY) -> DataFrame:
    """Aggregate orders to (keys, order_count, revenue, avg_ticket).

    Uses orders rather than lines, so each order counts exactly once, even if it has no lines.
    """
    revenue = money_sum("total")
    avg_ticket = mean_amount(revenue, "count(*)")
    return aggregate(
        orders, keys, order_count="count(*)", revenue=revenue, avg_ticket=avg_ticket
    )


def category_mix(lines: DataFrame) -> DataFrame:
    """Aggregate lines to (customer_id, category_id, units) for the loyalty analyses."""
    return aggregate(lines, ["customer_id", "category_id"], units="sum(units)")


def category_diversity(
    lines: DataFrame, keys: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Return (keys, category_count), using an exact distinct count."""
    return aggregate(lines, keys, category_count="count(DISTINCT category_id)")


def customer_metrics(
    orders: DataFrame, lines: DataFrame, keys: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Return spend metrics and category count for each customer with at least one order line."""
    return customer_spend(orders, keys).join(
        category_diversity(lines, keys), list(keys)
    )


def filter_diverse(
    metrics: DataFrame, min_categories: int = MIN_CATEGORIES
) -> DataFrame:
    """Keep customers who bought in at least ``min_categories`` categories."""
    return metrics.filter(f"category_count >= {min_categories}")


def loyal_customers(
    metrics: DataFrame,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` qualifying customers ranked by average ticket, overall or per ``keys``."""
    return _top_k_by_avg_ticket(filter_diverse(metrics, min_categories), k, keys)


def loyal_by_threshold(metrics: DataFrame, k: int = LOYAL_COUNT) -> DataFrame:
    """Rank loyal customers in one pass for every ``min_categories`` that any customer meets.

    Only the top ``k`` per category count can appear in a ranking, so only those rows are exploded.
    """
    candidates = _top_k_by_avg_ticket(metrics, k, ["category_count"]).selectExpr(
        "*", "explode(sequence(1, category_count)) AS min_categories"
    )
    return _top_k_by_avg_ticket(candidates, k, ["min_categories"]).select(
        "min_categories",
        "rank",
        "customer_id",
        "order_count",
        "avg_ticket",
        "category_count",
    )


def cohort_lines(lines: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter ``lines`` to the customers in ``cohort``."""
    return lines.join(cohort.select("customer_id"), "customer_id", "left_semi")


def category_units(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Return (category_id, category_name, units), restricted to ``categories``."""
    return with_category_name(
        aggregate(lines, ["category_id"], units="sum(units)"), categories
    )


def cohort_top_category(
    lines: DataFrame, cohort: DataFrame, categories: DataFrame, k: int = 1
) -> DataFrame:
    """Return the cohort's top ``k`` categories by units bought, restricted to ``categories``."""
    units = category_units(cohort_lines(lines, cohort), categories)
    return units.orderBy(desc("units"), "category_id").limit(k)


def cohort_category_shares(
    lines: DataFrame, cohort: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return units and unit share per category in ``categories``, overall and for the cohort."""
    units = aggregate(
        lines.join(
            cohort.selectExpr("customer_id", "true AS is_loyal"), "customer_id", "left"
        ),
        ["category_id"],
        units="sum(units)",
        loyal_units="sum(IF(is_loyal, units, 0))",
    )
    return with_category_name(units, categories).selectExpr(
        "*",
        f"{ratio('units', 'sum(units) OVER ()')} AS share",
        f"{ratio('loyal_units', 'sum(loyal_units) OVER ()')} AS loyal_share",
    )


def home_stores(store_orders: DataFrame) -> DataFrame:
    """Return the ``location_id`` where each customer ordered most, breaking ties by lowest id."""
    order_counts = store_orders.groupBy("customer_id", "location_id").count()
    return top_k(order_counts, 1, [desc("count"), "location_id"], CUSTOMER_KEY).drop(
        "count", "rank"
    )


def compare_rankings(
    metrics: DataFrame, scopes: Sequence[str], k: int = LOYAL_COUNT
) -> DataFrame:
    """Return ``rank_<scope>`` and ``avg_ticket_<scope>`` for customers in any scope's top ``k``.

    ``metrics`` should be materialized, with one row per customer and scope. Ranks beyond ``k`` need
    no sort: a single pass counts the customers ranked at or above each of the few top customers.
    """
    top_customers = cohort_lines(metrics, _top_k_by_avg_ticket(metrics, k, ["scope"]))
    thresholds = top_customers.selectExpr(
        "scope", "customer_id AS leader", "avg_ticket AS mark"
    )
    at_or_above = metrics.join(
        broadcast(materialize_local(thresholds, k * len(scopes) ** 2)), "scope"
    ).filter("avg_ticket > mark OR (avg_ticket = mark AND customer_id <= leader)")
    agg_exprs = {}
    for scope in scopes:
        agg_exprs[f"rank_{scope}"] = f"sum(IF(scope = '{scope}', 1, NULL))"
        agg_exprs[f"avg_ticket_{scope}"] = f"max(IF(scope = '{scope}', mark, NULL))"
    return aggregate(at_or_above, ["leader AS customer_id"], **agg_exprs)


def loyal_history(
    orders: DataFrame,
    lines: DataFrame,
    min_categories: int = MIN_CATEGORIES,
    k: int = LOYAL_COUNT,
) -> DataFrame:
    """Return the loyal customer ranking as of each month end. ``lines`` also needs ``placed_at``.

    A customer's cumulative metrics change only in months with an order, so each snapshot is valid
    until the next such month. Only the top ``k`` snapshots per validity interval can appear in a
    ranking, so the rest are pruned before the intervals are exploded into months.
    """
    calendar = Calendar.months(*date_bounds(orders))
    events = orders.select("customer_id", "placed_at", "total").unionByName(
        first_category_purchases(lines), allowMissingColumns=True
    )
    monthly_deltas = aggregate(
        events,
        ["customer_id", f"{calendar.step_of('placed_at')} AS since"],
        orders="count(total)",
        spent="sum(total)",
        entered="count(category_id)",
    )
    customer_window = over(CUSTOMER_KEY, "since")
    snapshots = monthly_deltas.selectExpr(
        "customer_id",
        "since",
        f"lead(since, 1, {calendar.length}) {customer_window} - 1 AS until",
        f"sum(orders) {customer_window} AS order_count",
        f"CAST(sum(spent) {customer_window} AS {MONEY_SUM}) AS revenue",
        f"sum(entered) {customer_window} AS category_count",
    ).selectExpr("*", f"{mean_amount('revenue', 'order_count')} AS avg_ticket")

    candidates = (
        loyal_customers(snapshots, min_categories, k, ["since", "until"])
        .selectExpr("*", "explode(sequence(since, until)) AS step")
        .selectExpr("*", f"{calendar.period_at('step')} AS month")
    )
    return _top_k_by_avg_ticket(candidates, k, ["month"]).select(
        "month", "rank", "customer_id", "order_count", "avg_ticket", "category_count"
    )


def find_lookalikes(
    mix: DataFrame, loyal: DataFrame, k: int = LOYAL_COUNT
) -> DataFrame:
    """Match each non-loyal customer to the nearest loyal one by cosine similarity of category mix.

    ``mix`` comes from ``category_mix`` and ``loyal`` has at most ``k`` rows. The loyal vectors are
    pivoted to one column each, so a single aggregation computes all of a customer's dot products.
    """
    vectors = mix.filter("units != 0").withColumn("units", expr("double(units)"))
    norms = aggregate(
        cohort_lines(vectors, loyal), CUSTOMER_KEY, length="sqrt(sum(units * units))"
    )
    loyal_norms = {
        f"model_{i}": row for i, row in enumerate(sorted(collect_bounded(norms, k)))
    }
    if not loyal_norms:
        placeholder_cols = "customer_id AS loyal_customer_id", "units AS similarity"
        return vectors.filter("false").selectExpr("customer_id", *placeholder_cols)

    weights, cosines, when_clauses = {}, {}, []
    for col_name, (loyal_id, norm) in loyal_norms.items():
        weights[col_name] = f"sum(IF(customer_id = {loyal_id}, units, 0)) / {norm!r}D"
        cosines[col_name] = (
            f"coalesce(sum(units * {col_name}), 0) / sqrt(sum(units * units))"
        )
        when_clauses.append(
            f"WHEN {col_name} >= similarity - {COSINE_TOLERANCE} THEN {loyal_id}L"
        )
    is_loyal = col("customer_id").isin(
        [row.customer_id for row in loyal_norms.values()]
    )
    category_weights = aggregate(vectors.filter(is_loyal), ["category_id"], **weights)
    non_loyal = vectors.filter(~is_loyal).join(
        splittable(category_weights, "category_id"), "category_id", "left"
    )
    return (
        aggregate(non_loyal, CUSTOMER_KEY, **cosines)
        .selectExpr("*", f"array_max(array({', '.join(loyal_norms)})) AS similarity")
        .selectExpr("*", f"CASE {' '.join(when_clauses)} END AS loyal_customer_id")
        .select("customer_id", "loyal_customer_id", "similarity")
    )


def gap_offers(
    purchases: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    min_categories: int = 10,
    max_categories: int = MIN_CATEGORIES - 1,
) -> DataFrame:
    """Recommend to nearly loyal customers the top active product in each unpurchased category.

    Products are ranked by buyer count. ``purchases`` has one row per (customer_id, product_id),
    with its ``category_id``.
    """
    active_products = products.filter("is_active").selectExpr(
        "id AS product_id", "name AS product_name", "category_id"
    )
    buyer_counts = aggregate(purchases, ["product_id"], buyers="count(*)").join(
        active_products, "product_id"
    )
    sort_order = [desc("buyers"), "product_id"]
    top_products = top_k(
        with_category_name(buyer_counts, categories), 1, sort_order, ["category_id"]
    )
    product_cols = "product_id", "product_name", "buyers"
    offers = materialize(
        with_row_number(
            top_products.select("category_id", *product_cols), "offer", ["category_id"]
        )
    )

    purchased_categories = purchases.select("customer_id", "category_id").distinct()
    nearly_loyal = count_by_key(
        purchased_categories, "customer_id", "category_count"
    ).filter(f"category_count BETWEEN {min_categories} AND {max_categories}")
    # The explode wastes little: the anti join drops at most ``max_categories`` rows per customer.
    return (
        nearly_loyal.selectExpr(
            "*", f"explode(sequence(1L, {offers.count()}L)) AS offer"
        )
        .join(offers, "offer")
        .join(purchased_categories, ["customer_id", "category_id"], "left_anti")
        .select("customer_id", "category_id", "category_count", *product_cols)
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return retention as (first_month, months_later, active_customers, revenue, retained_share).

    Cohorts are defined by first order month. Each has a row for every month from then through the
    month of the latest order in ``orders``, zero-filled where none of its customers ordered.
    """
    group_keys = ["customer_id", f"{month_start('placed_at')} AS month"]
    monthly_spend = aggregate(orders, group_keys, spent="sum(total)").selectExpr(
        "*", f"min(month) {over(CUSTOMER_KEY)} AS first_month"
    )
    cohorts = aggregate(
        monthly_spend,
        ["first_month", "month"],
        active_customers="count(*)",
        revenue=money_sum("spent"),
    )
    filled = fill_gaps(cohorts, Calendar.months(*date_bounds(orders)), ["first_month"])
    return filled.filter("month >= first_month").selectExpr(
        "first_month",
        "int(months_between(month, first_month)) AS months_later",
        "active_customers",
        "revenue",
        f"active_customers / max(active_customers) {over(['first_month'])} AS retained_share",
    )


def find_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Return (tax_id, account_count, min_id) for tax ids with more than one account."""
    account_counts = aggregate(
        customers, ["tax_id"], account_count="count(*)", min_id="min(id)"
    )
    return account_counts.filter("account_count > 1")


def first_category_purchases(lines: DataFrame) -> DataFrame:
    """Return the earliest ``placed_at`` per (customer_id, category_id)."""
    return aggregate(lines, ["customer_id", "category_id"], placed_at="min(placed_at)")


def qualification_times(
    first_purchases: DataFrame, min_categories: int = MIN_CATEGORIES
) -> DataFrame:
    """Return when each qualifying customer first bought and when they reached ``min_categories``."""
    customer_times = aggregate(
        first_purchases.selectExpr(
            "*", f"row_number() {over(CUSTOMER_KEY, 'placed_at')} AS nth"
        ),
        CUSTOMER_KEY,
        category_count="count(*)",
        first_bought_at="min(placed_at)",
        qualified_at=f"max(IF(nth = {min_categories}, placed_at, NULL))",
    )
    return filter_diverse(customer_times, min_categories)
