"""The five JSON reports behind the dashboard, from loaded tables or straight from CSV files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs import CAMPAIGN_PRODUCT, FORECAST_PRODUCT
from tillmark.jobs.audits import build_profile_document
from tillmark.jobs.demand import write_forecast
from tillmark.jobs.loyalty import define_loyalty_views
from tillmark.jobs.recommendations import write_recommendations
from tillmark.jobs.sales import define_weekday_report
from tillmark.operators.calendars import HOLDOUT, Holdout
from tillmark.operators.customers import LOYAL_COUNT, category_mix, cohort_top_category
from tillmark.operators.daily import weekday_extremes
from tillmark.operators.forecast import forecast_score
from tillmark.operators.recommend import PURCHASE_KEY, recommend, require_product
from tillmark.plans.grouping import aggregate
from tillmark.plans.literal import materialize_local
from tillmark.plans.parallel import run_concurrently, union_all
from tillmark.plans.scratch import materialize, output_folder
from tillmark.sources.csv_files import compute_folder_fingerprint
from tillmark.sources.csv_tables import Delivery
from tillmark.sources.documents import (
    MAX_LIST_LENGTH,
    build_json_array,
    export_report,
    build_json_object,
)
from tillmark.sources.schema_file import read_schema, write_schema
from tillmark.sources.shop import Shop
from tillmark.sources.warehouse import Warehouse


def publish_reports(
    shop: Shop,
    out_dir: str,
    forecast_product: str,
    campaign_product: str,
    holdout: Holdout,
    max_rows: int,
) -> dict[str, DataFrame]:
    """Replace the views, the two result tables and ``reports/<name>.json``; return the reports.

    The tables are published together, and only once all five reports are ready. So an unknown
    product, or a list of more than ``max_rows``, leaves tables and reports as they were.
    """
    require_product(shop.products, campaign_product)
    # Loyalty and recommendations both start from this, so all lines are joined only once.
    lines = shop.product_lines("customer_id")
    purchases = materialize(aggregate(lines, PURCHASE_KEY, units="sum(units)"))

    def profile() -> DataFrame:
        return build_profile_document(shop.as_stored("shop_orders"), max_rows)

    def loyalty() -> DataFrame:
        listed = shop.products.selectExpr("id AS product_id", "category_id")
        mix = materialize(category_mix(purchases.join(listed, "product_id")))
        loyal = materialize_local(define_loyalty_views(shop.orders, mix), LOYAL_COUNT)
        top_category = build_json_object(
            cohort_top_category(mix, loyal, shop.categories)
        )
        ranked = build_json_array(loyal, "rank").toDF("customers")
        return build_json_object(ranked, top_category=top_category)

    def weekday() -> DataFrame:
        return build_json_array(define_weekday_report(shop.orders), "iso_dow")

    def forecast() -> DataFrame:
        rows = write_forecast(shop, staged, forecast_product, holdout)
        return build_json_array(rows, "month", max_rows)

    def recommendations() -> DataFrame:
        rows = recommend(purchases, shop.products, campaign_product)
        return build_json_array(
            write_recommendations(rows, staged, "recommendations"), "rank"
        )

    def finish(build: Callable[[], DataFrame]) -> tuple[str, DataFrame]:
        return build.__name__, materialize_local(build(), 1)

    builders = [profile, loyalty, weekday, forecast, recommendations]
    with Warehouse(shop.spark, out_dir).transaction() as staged:
        documents = dict(
            run_concurrently(shop.spark, [partial(finish, build) for build in builders])
        )
    exports = [
        partial(export_report, document, f"{out_dir}/reports/{name}.json")
        for name, document in documents.items()
    ]
    return dict(zip(documents, run_concurrently(shop.spark, exports)))


def compute_headline_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The one row of figures that the dashboard leads with. A figure without data is null."""
    single_rows = {
        "loyalty": reports["loyalty"],
        "days": weekday_extremes(reports["weekday"]),
        "score": forecast_score(reports["forecast"], skip_missing=True),
        "best_match": reports["recommendations"].filter("rank = 1"),
    }
    figures = reports["profile"].withColumns(
        {
            name: row.selectExpr("struct(*)").scalar()
            for name, row in single_rows.items()
        }
    )
    return figures.selectExpr(
        "row_count AS order_count",
        "avg_value AS avg_total",
        "get(loyalty.customers, 0).customer_id AS top_customer_id",
        "loyalty.top_category.category_name AS top_category",
        "loyalty.top_category.units AS top_category_units",
        *[
            f"days.{figure}"
            for figure in ("best_day", "best_avg", "worst_day", "worst_avg")
        ],
        "score.*",
        "best_match.neighbor_name AS top_neighbor",
    )


def build_report_entries(reports: Mapping[str, DataFrame]) -> DataFrame:
    """(report, position, label, value): the points that the dashboard plots.

    Position 0 of the loyalty report is the loyal customers' top category.
    """
    statuses = reports["profile"].selectExpr("inline(statuses)")
    loyal = reports["loyalty"].selectExpr("inline(customers)")
    top_category = (
        reports["loyalty"].filter("top_category IS NOT NULL").select("top_category.*")
    )
    nth_month = "row_number() OVER (ORDER BY month)"
    demand = "IF(split = 'test', forecast, actual)"
    plots = [
        ("profile", statuses, "rank", "status", "status_count"),
        ("loyalty", top_category, "0", "category_name", "units"),
        ("loyalty", loyal, "rank", "customer_id", "avg_ticket"),
        ("weekday", reports["weekday"], "iso_dow", "day_name", "avg_sales"),
        ("forecast", reports["forecast"], nth_month, "month", demand),
        (
            "recommendations",
            reports["recommendations"],
            "rank",
            "neighbor_name",
            "similarity",
        ),
    ]
    return union_all(
        rows.selectExpr(
            f"'{report}' AS report",
            f"int({position}) AS position",
            f"string({label}) AS label",
            f"double({value}) AS value",
        )
        for report, rows, position, label, value in plots
    )


def export_dashboard_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forecast_product: str = FORECAST_PRODUCT,
    campaign_product: str = CAMPAIGN_PRODUCT,
    holdout: Holdout = HOLDOUT,
    max_rows: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Publish the five reports, and return the headline figures as read back from the files.

    A report is put together in one place, so the job fails on a list of more than ``max_rows``.
    """
    shop = Shop(spark, data_dir)
    root = output_folder(spark, out_dir, "dashboard")
    reports = publish_reports(
        shop, root, forecast_product, campaign_product, holdout, max_rows
    )
    return compute_headline_metrics(reports)


def full_refresh(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    forecast_product: str = FORECAST_PRODUCT,
    campaign_product: str = CAMPAIGN_PRODUCT,
    holdout: Holdout = HOLDOUT,
    max_rows: int = MAX_LIST_LENGTH,
) -> DataFrame:
    """Run everything from a folder of CSV files to the five reports, and return their entries.

    Each stage replaces its output whole, so after a stop the job is simply started again. The
    tables remember which files they came from; while those are unchanged, the load is not repeated.
    """
    root = output_folder(spark, out_dir, "refresh")
    warehouse = Warehouse(spark, root)
    delivered = compute_folder_fingerprint(spark, csv_dir)
    if warehouse.notes.get("delivery") != delivered:
        delivery = Delivery.of_folder(spark, csv_dir)
        schema_file = f"{root}/schema.sql"
        write_schema(delivery.column_types(), schema_file)
        with warehouse.transaction() as staged:
            delivery.load(read_schema(spark, schema_file), staged)
            staged.notes["delivery"] = delivered
    shop = Shop(spark, root)
    reports = publish_reports(
        shop, root, forecast_product, campaign_product, holdout, max_rows
    )
    return build_report_entries(reports)
