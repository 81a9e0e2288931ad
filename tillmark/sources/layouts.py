"""Schemas for the retail chain's tables, with columns in CSV export order."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = _COUNT = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(14, 2)
_RATE = DecimalType(5, 2)
_QUANTITY = DecimalType(12, 3)
_AUDIT_TIMESTAMPS = {"created_at": _TIME, "updated_at": _TIME}


def _build_schema(optional: Collection[str] = (), **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in columns.items()
        ]
    )


ORDERS = _build_schema(
    id=_ID,
    order_number=_TEXT,
    channel=_TEXT,
    customer_id=_ID,
    salesperson_id=_ID,
    location_id=_ID,
    status=_TEXT,
    subtotal=_MONEY,
    discount_amount=_MONEY,
    total=_MONEY,
    placed_at=_TIME,
    **_AUDIT_TIMESTAMPS,
    optional=["salesperson_id"],
)

ORDER_FEED = StructType([*_build_schema(feed_id=_ID, received_at=_TIME), *ORDERS])

ORDER_ITEMS = _build_schema(
    id=_ID,
    order_id=_ID,
    product_variant_id=_ID,
    quantity=_COUNT,
    unit_price=_MONEY,
    icms_rate=_RATE,
    ipi_rate=_RATE,
    line_total=_MONEY,
)

PRODUCT_VARIANTS = _build_schema(
    id=_ID,
    product_id=_ID,
    sku=_TEXT,
    barcode_ean=_ID,
    sale_price=_MONEY,
    cost_price=_MONEY,
    weight_kg=_QUANTITY,
    icms_rate=_RATE,
    ipi_rate=_RATE,
    is_active=_FLAG,
    **_AUDIT_TIMESTAMPS,
    optional=["barcode_ean"],
)

PRODUCTS = _build_schema(
    id=_ID,
    name=_TEXT,
    description=_TEXT,
    brand_id=_ID,
    category_id=_ID,
    ncm_code=_ID,
    unit_of_measure=_TEXT,
    is_active=_FLAG,
    **_AUDIT_TIMESTAMPS,
    optional=["description"],
)

CATEGORIES = _build_schema(
    id=_ID,
    name=_TEXT,
    slug=_TEXT,
    parent_category_id=_ID,
    is_active=_FLAG,
    **_AUDIT_TIMESTAMPS,
    optional=["parent_category_id"],
)

CUSTOMERS = _build_schema(
    id=_ID,
    person_type=_TEXT,
    legal_name=_TEXT,
    trade_name=_TEXT,
    tax_id=_ID,
    state_registration=_TEXT,
    email=_TEXT,
    phone=_TEXT,
    is_active=_FLAG,
    **_AUDIT_TIMESTAMPS,
    optional=["trade_name", "state_registration", "email", "phone"],
)

PAYMENTS = _build_schema(
    id=_ID,
    order_id=_ID,
    method=_TEXT,
    installments=_COUNT,
    amount=_MONEY,
    status=_TEXT,
    paid_at=_TIME,
    **_AUDIT_TIMESTAMPS,
    optional=["paid_at"],
)

RETURN_ITEMS = _build_schema(
    id=_ID,
    return_id=_ID,
    order_item_id=_ID,
    quantity=_QUANTITY,
    action=_TEXT,
    exchange_variant_id=_ID,
    unit_refund_amount=_MONEY,
    optional=["exchange_variant_id"],
)

STOCK_LEVELS = _build_schema(
    product_variant_id=_ID,
    location_id=_ID,
    quantity_on_hand=_QUANTITY,
    reorder_point=_TEXT,
    updated_at=_TIME,
    optional=["reorder_point"],
)

# The access key is a string because it has 44 digits and may have leading zeros.
FISCAL_INVOICES = _build_schema(
    id=_ID,
    order_id=_ID,
    nfe_number=_TEXT,
    nfe_access_key=_TEXT,
    series=_ID,
    issued_at=_TIME,
    status=_TEXT,
    total_amount=_MONEY,
    xml_storage_uri=_TEXT,
    **_AUDIT_TIMESTAMPS,
)

STOCK_MOVEMENTS = _build_schema(
    id=_ID,
    product_variant_id=_ID,
    location_id=_ID,
    movement_type=_TEXT,
    quantity=_QUANTITY,
    reference_table=_TEXT,
    reference_id=_ID,
    employee_id=_ID,
    notes=_TEXT,
    occurred_at=_TIME,
    created_at=_TIME,
    optional=["reference_table", "reference_id", "employee_id", "notes"],
)

PRODUCT_SUPPLIERS = _build_schema(
    product_variant_id=_ID,
    supplier_id=_ID,
    supplier_sku=_TEXT,
    last_quoted_cost=_MONEY,
    lead_time_days=_COUNT,
    is_preferred=_FLAG,
    **_AUDIT_TIMESTAMPS,
    optional=["supplier_sku"],
)

PURCHASE_ORDERS = _build_schema(
    id=_ID,
    po_number=_TEXT,
    supplier_id=_ID,
    buyer_id=_ID,
    destination_location_id=_ID,
    status=_TEXT,
    currency=_TEXT,
    subtotal=_MONEY,
    total=_MONEY,
    placed_at=_TIME,
    expected_delivery_at=DateType(),
    **_AUDIT_TIMESTAMPS,
    optional=["expected_delivery_at"],
)

PURCHASE_ORDER_ITEMS = _build_schema(
    id=_ID,
    purchase_order_id=_ID,
    product_variant_id=_ID,
    quantity_ordered=_COUNT,
    unit_cost=_MONEY,
    line_total=_MONEY,
)

GOODS_RECEIPT_ITEMS = _build_schema(
    id=_ID,
    goods_receipt_id=_ID,
    purchase_order_item_id=_ID,
    quantity_received=_QUANTITY,
)

CATALOG_EXPORT = _build_schema(
    id=_ID, name=_TEXT, description=_TEXT, brand_id=_ID, optional=["description"]
)

# Streams accept any quantity whose raw value is below 10^9, even if it rounds up to that limit.
_ROUNDED_QUANTITY_FIELD = StructField(
    "quantity", DecimalType(13, 3), False, {"below": 10**9}
)
STREAMED_MOVEMENTS = StructType(
    [
        _ROUNDED_QUANTITY_FIELD if field.name == "quantity" else field
        for field in STOCK_MOVEMENTS
    ]
)

# Schemas of the Parquet tables in a data folder, keyed by table name.
TABLE_SCHEMAS = {
    "shop_orders": ORDERS,
    "order_feed": ORDER_FEED,
    "order_items": ORDER_ITEMS,
    "product_variants": PRODUCT_VARIANTS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "customers": CUSTOMERS,
    "payments": PAYMENTS,
    "return_items": RETURN_ITEMS,
    "stock_levels": STOCK_LEVELS,
    "csv_files": _build_schema(file_path=_TEXT, header=_TEXT, optional=["header"]),
    "csv_records": _build_schema(record_id=_ID, file_path=_TEXT, body=_TEXT),
}
