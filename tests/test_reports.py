"""Tests for dashboard report exports and the end-to-end refresh from CSV files."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.shops import to_csv_text, make_edge_case_tables, write_files, write_shop
from tillmark.jobs import audits, reports
from tillmark.jobs.loyalty_sql import LOYAL_CUSTOMERS
from tillmark.jobs.reports_sql import REPORT_ENTRIES
from tillmark.sources import documents, layouts
from tillmark.sources.shop import EXPORT_NAMES
from tillmark.sources.warehouse import Warehouse

EXPORTED_TABLES = (
    "shop_orders",
    "order_items",
    "product_variants",
    "products",
    "categories",
)


def read_published_reports(out_dir):
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(out_dir, "reports").iterdir()
    }


def write_export(folder, tables):
    texts = {
        name: to_csv_text(layouts.TABLE_SCHEMAS[name], tables[name])
        for name in EXPORTED_TABLES
    }
    return write_files(
        folder, {f"{EXPORT_NAMES.get(n, n)}.csv": text for n, text in texts.items()}
    )


def test_reports_are_sorted_json_and_preserved_on_failure(
    spark, odd_dir, young_dir, tmp_path
):
    write_files(tmp_path, {"reports/profile.json": '"from an earlier run"'})
    reports.export_dashboard_reports(spark, odd_dir, str(tmp_path))
    texts = read_published_reports(tmp_path)
    names = ["profile", "loyalty", "weekday", "forecast", "recommendations"]
    assert texts.keys() == set(names)
    profile, loyalty, weekdays, months, neighbors = (
        json.loads(texts[name]) for name in names
    )

    counts = [status["status_count"] for status in profile["statuses"]]
    assert (
        counts == sorted(counts, reverse=True) and sum(counts) == profile["row_count"]
    )
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", profile["first_ts"])
    assert profile["max_value"] == 9999.99
    ranked = fetch_sql_rows(
        f"SELECT customer_id, rank FROM ({LOYAL_CUSTOMERS}) ORDER BY rank", odd_dir
    )
    assert (
        [(row["customer_id"], row["rank"]) for row in loyalty["customers"]]
        == ranked
        != []
    )
    assert loyalty["top_category"].keys() == {"category_id", "category_name", "units"}
    assert [day["iso_dow"] for day in weekdays] == list(range(1, 8))
    assert "Sábado" in texts["weekday"]
    assert months[0]["forecast"] is None and months[-1]["month"] == "2026-03-01"
    assert [neighbor["rank"] for neighbor in neighbors] == [1, 2, 3, 4, 5]

    with pytest.raises(ValueError, match="No product is named"):
        reports.export_dashboard_reports(
            spark, young_dir, str(tmp_path), campaign_product="?"
        )
    assert read_published_reports(tmp_path) == texts

    manifest = Warehouse(spark, str(tmp_path)).manifest
    tables = make_edge_case_tables(seed=2)
    tables["products"].append(dict(id=10**6, name="never sold"))
    unsold_dir = write_shop(tmp_path / "unsold", **tables)
    with pytest.raises(ValueError, match="no buyers"):
        reports.export_dashboard_reports(
            spark, unsold_dir, str(tmp_path), campaign_product="never sold"
        )
    assert (
        read_published_reports(tmp_path) == texts
        and Warehouse(spark, str(tmp_path)).manifest == manifest
    )


def test_report_over_max_rows_raises_instead_of_truncating(spark, odd_dir, tmp_path):
    def export(row_count):
        document = documents.build_json_array(spark.range(row_count), "id", max_rows=3)
        return documents.export_report(document, f"{tmp_path}/list.json")

    assert [export(row_count).count() for row_count in (0, 3)] == [0, 3]
    with pytest.raises(Exception, match="Too many rows"):
        export(4)
    with pytest.raises(Exception, match="Too many rows"):
        audits.orders_profile_report(spark, odd_dir, str(tmp_path), max_rows=2)


def test_full_refresh_resumes_and_reloads_only_new_files(
    spark, odd_dir, young_dir, tmp_path, monkeypatch
):
    csv_dir = write_export(tmp_path / "in", make_edge_case_tables())
    out_dir = str(tmp_path / "out")

    def fail_export(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "export_report", fail_export)
        reports.full_refresh(spark, csv_dir, out_dir)
    loaded_files = Warehouse(spark, out_dir).read("orders").inputFiles()

    assert_matches_sql(
        reports.full_refresh(spark, csv_dir, out_dir), REPORT_ENTRIES, odd_dir
    )
    assert Warehouse(spark, out_dir).read("orders").inputFiles() == loaded_files
    assert Path(out_dir, "schema.sql").read_text().count("CREATE TABLE") == len(
        EXPORTED_TABLES
    )

    write_export(tmp_path / "in", make_edge_case_tables(seed=2, days_open=375))
    assert_matches_sql(
        reports.full_refresh(spark, csv_dir, out_dir), REPORT_ENTRIES, young_dir
    )


def test_full_refresh_requires_csv_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        reports.full_refresh(spark, str(tmp_path))
