"""Small synthetic shop datasets for tests. Much of the data is intentionally invalid."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillmark.jobs import CAMPAIGN_PRODUCT, FORECAST_PRODUCT
from tillmark.sources import layouts

Record = dict[str, Any]

LAST_ORDER_TIME = datetime(2026, 12, 30, 23, 30)

_DEFAULTS_BY_TYPE = {
    LongType: 1,
    StringType: "x",
    BooleanType: True,
    DecimalType: Decimal(1),
    TimestampNTZType: datetime(2024, 1, 1),
}

PRODUCT_NAMES = (
    *(FORECAST_PRODUCT, CAMPAIGN_PRODUCT) * 2,
    FORECAST_PRODUCT + "4",
    FORECAST_PRODUCT.upper(),
    *(
        "Remo",
        "remo ",
        " Remo",
        "Remos",
        "Demo",
        "emo",
        "Rémo",
        "Reom",
        "Re mo",
        "Remmo",
    ),
    *("", " ", "a", "b", "⚓", "🐟", "a🐟", "Âncora 1", "âncora 2", "Ancora 1"),
)

EDGE_CASE_FIELDS = (
    *(
        "",
        '""',
        " ",
        "\N{NO-BREAK SPACE}7\t",
        "007",
        "+5",
        "-0",
        "1.",
        ".5",
        "1e3",
        "1E-2",
        ".",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "1",
        "4" * 44,
        "12.345",
        "0.005",
    ),
    *(
        "TRUE",
        "false",
        "yes",
        "NULL",
        "2024-1-5",
        "2024-02-30",
        "2024-09-08 00:30:00",
        "１２",
    ),
    *(
        "2024-01-05T1:2:3",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:00.5",
        "1000000000000",
    ),
    *(
        '"1,5"',
        '"12"',
        '"two\nlines"',
        '"say ""hi"""',
        "back\\slash",
        "#note",
        "ação 🐟",
    ),
)


def fill_defaults(schema: StructType, overrides: Mapping[str, Any]) -> Record:
    """Build a row, filling missing columns with null if nullable or a type default otherwise."""
    defaults = {
        c.name: None if c.nullable else _DEFAULTS_BY_TYPE[type(c.dataType)]
        for c in schema
    }
    return defaults | dict(overrides)


def append_rows(
    folder: Path | str, table: str, rows: Iterable[Mapping[str, Any]]
) -> None:
    """Append rows to a table as a single Parquet file."""
    schema = layouts.TABLE_SCHEMAS[table]
    data = pa.Table.from_pylist(
        [fill_defaults(schema, row) for row in rows], to_arrow_schema(schema)
    )
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(data, table_dir / f"{uuid4().hex}.parquet")


def write_shop(folder: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write a shop dataset to ``folder``. Omitted tables are written empty."""
    for table in layouts.TABLE_SCHEMAS:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def to_csv_line(values: Iterable[Any]) -> str:
    """Serialize values as one CSV record, distinguishing nulls from empty strings."""

    def format_field(value: Any) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, values))


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files exactly as given, without newline translation."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def to_csv_text(schema: StructType, rows: Iterable[Mapping[str, Any]]) -> str:
    """Serialize rows as CSV text with a header."""
    records = [schema.names, *(fill_defaults(schema, row).values() for row in rows)]
    return "".join(f"{to_csv_line(record)}\n" for record in records)


def make_edge_case_tables(
    seed: int = 1, days_open: int = 1400
) -> dict[str, list[Record]]:
    """Generate tables with ties, duplicates, orphans, skewed keys, negative amounts and typos."""
    rng = random.Random(seed)
    orders = [_make_order(rng, order_id, days_open) for order_id in range(1, 601)]
    items = [_make_order_item(rng, item_id) for item_id in range(1, 2401)]
    return {
        **_make_catalog(rng),
        **_make_csv_archive(rng, orders),
        "shop_orders": _add_duplicates(rng, orders),
        "order_items": _add_duplicates(rng, items),
        "order_feed": [
            _make_order_update(rng, feed_id, orders) for feed_id in range(1, 241)
        ],
        "payments": _add_duplicates(
            rng,
            [_make_payment(rng, payment_id, orders) for payment_id in range(1, 501)],
        ),
        "return_items": _add_duplicates(
            rng, [_make_return(rng, return_id) for return_id in range(1, 201)]
        ),
        "customers": [
            dict(
                id=customer_id,
                person_type=rng.choice(["PF", "PF", "PJ", "pj"]),
                tax_id=_random_skewed_key(rng, 40),
                trade_name=rng.choice([None, "", "\N{IDEOGRAPHIC SPACE}\t", " Loja"]),
                is_active=rng.random() < 0.8,
            )
            for customer_id in (*range(1, 36), *range(50, 60))
        ],
    }


def _random_skewed_key(rng: random.Random, max_key: int) -> int:
    """Return the hot key 1 a third of the time, otherwise a uniform key up to ``max_key``."""
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_key)


def _random_amount(rng: random.Random) -> Decimal:
    return Decimal(
        rng.choice(["0", "-20", "0.10", "10", "10", "10", "30", "30", "9999.99"])
    )


def _add_duplicates(rng: random.Random, rows: list[Record]) -> list[Record]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[1]] * 25
    return rng.sample(rows, len(rows))


def _make_catalog(rng: random.Random) -> dict[str, list[Record]]:
    # Covers a chain, a cycle with a branch, a self-reference and a missing parent.
    parents = {2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 9, 8: 7, 9: 8, 10: 9, 11: 11, 12: 99}
    names = [
        *PRODUCT_NAMES,
        *(
            f"Cabo {_random_skewed_key(rng, 30)}"
            for _ in range(70 - len(PRODUCT_NAMES))
        ),
    ]
    return {
        "categories": [
            dict(
                id=category_id,
                name=f"Seção {category_id}",
                parent_category_id=parents.get(category_id),
            )
            for category_id in (*range(1, 15), 20)
        ],
        "products": [
            dict(
                id=product_id,
                name=name,
                description=rng.choice([None, "", 'Linha 1,\n"linha" 2']),
                category_id=product_id % 16 + 1,
                is_active=rng.random() < 0.8,
            )
            for product_id, name in enumerate(names, start=1)
            if product_id % 29
        ],
        "product_variants": [
            dict(id=variant_id, product_id=variant_id % 64)
            for variant_id in range(1, 100)
        ],
        "stock_levels": [
            dict(
                product_variant_id=_random_skewed_key(rng, 105),
                quantity_on_hand=_random_amount(rng) / 10,
            )
            for _ in range(200)
        ],
    }


def _make_order(rng: random.Random, order_id: int, days_open: int) -> Record:
    placed_at = LAST_ORDER_TIME - timedelta(
        days=rng.randrange(days_open), hours=rng.choice([0, 12, 23])
    )
    customer_id = _random_skewed_key(rng, 40)
    # Customers with even IDs always have the same total, to create ties in average order value.
    total = _random_amount(rng) if customer_id % 2 else Decimal("2000.10")
    return dict(
        id=order_id,
        channel=rng.choice(["pos", "pos", "pos", "web", "POS", "pos "]),
        customer_id=customer_id,
        salesperson_id=rng.choice([None, 7]),
        location_id=_random_skewed_key(rng, 9) if order_id % 100 else order_id,
        status=rng.choice(["paid", "paid", "paid", "paid", "Paid", "draft"]),
        subtotal=total + rng.choice([0, 0, 1]),
        discount_amount=Decimal(rng.choice([0, 0, 1])),
        total=total,
        placed_at=placed_at,
        created_at=placed_at + timedelta(hours=rng.choice([0, 0, 1, 900])),
        updated_at=LAST_ORDER_TIME,
    )


def _make_order_item(rng: random.Random, item_id: int) -> Record:
    quantity = rng.choice([0, -1, 1, 1, 1, 2, 3, 12])
    price = _random_amount(rng)
    return dict(
        id=item_id,
        order_id=_random_skewed_key(rng, 630),
        product_variant_id=_random_skewed_key(rng, 105),
        quantity=quantity,
        unit_price=price,
        line_total=quantity * price + rng.choice([0] * 19 + [1]),
    )


def _make_order_update(
    rng: random.Random, feed_id: int, orders: list[Record]
) -> Record:
    return rng.choice(orders) | dict(
        feed_id=feed_id,
        received_at=LAST_ORDER_TIME + timedelta(days=rng.randint(2, 30)),
        id=_random_skewed_key(rng, 80) * 9,
        placed_at=rng.choice(orders)["placed_at"]
        + timedelta(days=rng.choice([-200, 0, 200])),
        updated_at=LAST_ORDER_TIME + timedelta(days=rng.choice([-1, 0, 1, 1, 2])),
    )


def _make_payment(rng: random.Random, payment_id: int, orders: list[Record]) -> Record:
    order = orders[_random_skewed_key(rng, len(orders)) - 1]
    delay = timedelta(hours=rng.choice([0, 168]), seconds=rng.choice([-1, 0, 1]))
    return dict(
        id=payment_id,
        order_id=order["id"] + rng.choice([0] * 9 + [1000]),
        amount=rng.choice([order["total"], _random_amount(rng)]),
        status=rng.choice(["paid", "paid", "paid", "PAID", "failed"]),
        paid_at=order["placed_at"] + delay if rng.random() < 0.9 else None,
    )


def _make_return(rng: random.Random, return_id: int) -> Record:
    return dict(
        id=return_id,
        order_item_id=_random_skewed_key(rng, 2600),
        quantity=Decimal(rng.choice(["0.125", "1", "50"])),
        action=rng.choice(["refund", "refund", "Refund", "exchange"]),
    )


def _make_csv_archive(
    rng: random.Random, orders: list[Record]
) -> dict[str, list[Record]]:
    def format_row(schema: StructType, row: Record) -> str:
        return to_csv_line(fill_defaults(schema, row).values())

    def make_edge_case_lines(schema: StructType) -> list[str]:
        """Build CSV lines with each edge-case value in each column, plus two ragged records."""
        valid_fields = format_row(schema, {}).split(",")
        records = [
            [*valid_fields[:i], field, *valid_fields[i + 1 :]]
            for i in range(len(valid_fields))
            for field in EDGE_CASE_FIELDS
        ]
        return [
            ",".join(fields)
            for fields in (
                schema.names,
                *records,
                valid_fields[1:],
                [*valid_fields, ""],
            )
        ]

    def make_mixed_type_lines(column_names: Sequence[str]) -> list[str]:
        value_pairs = [rng.sample(EDGE_CASE_FIELDS, 2) for _ in column_names]
        return [
            to_csv_line(column_names),
            *(",".join(map(rng.choice, value_pairs)) for _ in range(2)),
            "short",
        ]

    header = to_csv_line(layouts.ORDERS.names)
    exported = orders[:60]
    corrected = [
        row | dict(salesperson_id=None, total=_random_amount(rng))
        for row in exported[20:40]
    ]
    column_names = [f"c{i}" for i in range(150)] + ['a "b", c', "d.e`"]
    files = {
        "initial/orders.csv": [
            header,
            *(format_row(layouts.ORDERS, row) for row in exported[5:] * 2),
        ],
        "followup/orders.csv": [
            header,
            *(
                format_row(layouts.ORDERS, row).replace(" 2", "T2")
                for row in exported[:55] + corrected
            ),
        ],
        "manual/orders.csv": make_edge_case_lines(layouts.ORDERS),
        "manual/stock_movements.csv": make_edge_case_lines(layouts.STOCK_MOVEMENTS),
        "initial/forms.CSV": make_mixed_type_lines(column_names),
        "manual/forms.CSV": make_mixed_type_lines(["new", *column_names[2:]]),
        "initial/header_only.csv": ["a,b"],
        "initial/nothing.csv": [],
        "initial/orders.csv.bak": ["a,b", "1,2"],
    }
    bodies = [(path, body) for path, lines in files.items() for body in lines[1:]]
    return {
        "csv_files": [
            dict(file_path=path, header=next(iter(lines), None))
            for path, lines in files.items()
        ],
        "csv_records": [
            dict(record_id=record_id, file_path=path, body=body)
            for record_id, (path, body) in enumerate(
                [*bodies, ("lost/stock_movements.csv", "1")]
            )
        ],
    }
