"""Builders for small raw test tables. All names, codes and malformed strings are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
EXPORTED_AT = datetime(2020, 10, 19, 4)

_INVALID_TIMESTAMPS = [
    None,
    "",
    "<NULL>",
    " ",
    "31.02.2020 9:00:00",
    "01.02.2020 24:00:00",
    "2020-02-01",
    "1.2.2020 1:2:3\n",
]
_INVALID_CODES = [
    None,
    "",
    "<NULL>",
    "СК",
    "СК7x",
    "СК 7",
    "СК+7",
    "СК７",
    "СК" + "1" * 19,
]
_INVALID_NUMBERS = [None, nan, inf, -inf]
_EDGE_CASE_NAMES = [
    None,
    "",
    "<NULL>",
    " ",
    "NA",
    ' Зонт "3/4"; серый, S ',
    "a\\",
    '\\"',
    "два\r\nряда\n",
    "#📦",
    "й",
    "и\u0306",
]
_SKUS = [
    (508, 1),
    (508, 2),
    (7, 0),
    (-45, 1),
    (2**40, 3),
    (9, -1),
    (10, 0),
    (11, 1),
    (12, 1),
    (13, 1),
    (14, 5),
]
_WAREHOUSES = [3, 7, -2, 104]


def write_tables(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write all raw tables as Parquet. Trailing values omitted from a row are written as null."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def week_start_time(week: int) -> datetime:
    return datetime(2018, 1, 1, 9) + timedelta(weeks=week - 1)


def format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%d.%m.%Y} {timestamp.hour}:{timestamp:%M:%S}"


def order(
    week: int,
    warehouse: int,
    item: int,
    quantity: float | None,
    variant: int | None = 0,
) -> tuple:
    """Build an order log row dated the Wednesday of the given week."""
    return (
        format_timestamp(week_start_time(week) + timedelta(days=2)),
        f"НМ{item}",
        variant,
        f"СК{warehouse:06}",
        quantity,
    )


def make_receipt(lead_time_days: float) -> tuple:
    """Build a receipt row that arrived in March 2020, `lead_time_days` after its reservation."""
    arrived_at = datetime(2020, 3, 10)
    reserved_at = arrived_at - timedelta(days=lead_time_days)
    return (
        "Завод",
        "000000017",
        "Склад",
        "СК1",
        format_timestamp(reserved_at),
        format_timestamp(arrived_at),
    )


def make_export_lines(
    file_name: str,
    lines: Sequence[str],
    header: str = "a;b",
    exported_at: datetime = EXPORTED_AT,
) -> list[tuple]:
    return [
        (file_name, line_number, exported_at, text)
        for line_number, text in enumerate([header, *lines], start=1)
    ]


def format_order_line(*order_args: int | float) -> str:
    """Format an `order` row as a line of a CSV export."""
    return _format_csv_line([*order(*order_args), "товар", "", "склад"], ";")


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate all raw tables with every kind of invalid data. A third of the orders and receipts duplicate one row."""
    rng = random.Random(seed)

    def maybe_corrupt(value, bad_values, probability=0.03):
        return rng.choice(bad_values) if rng.random() < probability else value

    def random_code(number):
        return rng.choice([f"СК{number:06}", f"CK{number}", f"📦Ж{number}  "])

    def random_timestamp(first_week, last_week):
        return week_start_time(rng.randint(first_week, last_week)) + timedelta(
            seconds=rng.randrange(6 * 86_400)
        )

    def generate_order(first_week, last_week):
        item, variant = rng.choice(_SKUS)
        quantity = maybe_corrupt(
            rng.choice([0, 0.1, 0.7, 1, 1, 2, 3]) + 4 * (item == 508),
            [-1, 29, 30, 3e6],
            0.05,
        )
        return (
            maybe_corrupt(
                format_timestamp(random_timestamp(first_week, last_week)),
                _INVALID_TIMESTAMPS,
            ),
            maybe_corrupt(random_code(item), _INVALID_CODES),
            maybe_corrupt(variant, [None]),
            maybe_corrupt(random_code(rng.choice(_WAREHOUSES)), _INVALID_CODES),
            maybe_corrupt(float(quantity), _INVALID_NUMBERS),
            *rng.choices(_EDGE_CASE_NAMES, k=3),
        )

    def generate_receipt():
        arrived_at = random_timestamp(100, 125)
        manufacturer = rng.choice([17, 18, -1])
        return (
            maybe_corrupt("Завод", _EDGE_CASE_NAMES, 0.2),
            maybe_corrupt(
                rng.choice([f"{manufacturer:09}", f"{manufacturer}.0"]),
                [None, "", "17.5", " 17"],
                0.1,
            ),
            maybe_corrupt("Склад", _EDGE_CASE_NAMES, 0.1),
            maybe_corrupt(random_code(rng.choice(_WAREHOUSES)), _INVALID_CODES),
            maybe_corrupt(
                format_timestamp(
                    arrived_at
                    - timedelta(hours=rng.choice([-1, 2, 24, 100, 250, 9000]))
                ),
                _INVALID_TIMESTAMPS,
            ),
            maybe_corrupt(format_timestamp(arrived_at), _INVALID_TIMESTAMPS),
        )

    def generate_catalog_entry(item, variant):
        attributes = [
            maybe_corrupt(rng.choice(values), [None], 0.15)
            for values in ([17, 18], [1, 2, 3])
        ]
        price = maybe_corrupt(
            rng.choice([9.99, 120.5, 700.1, 2500.0]), [*_INVALID_NUMBERS, 0.0], 0.2
        )
        return (
            maybe_corrupt(random_code(item), _INVALID_CODES),
            variant or None,
            *attributes,
            price,
            *rng.choices(_EDGE_CASE_NAMES, k=2),
        )

    def generate_delivery_time(warehouse, manufacturer):
        route = maybe_corrupt(random_code(warehouse), _INVALID_CODES, 0.1), manufacturer
        return *route, maybe_corrupt(
            rng.choice([-2.0, 4.0, 9.5]), _INVALID_NUMBERS, 0.2
        )

    def generate_forecast():
        (item, variant), model = rng.choice(_SKUS), rng.choice(
            ["ridge", "boosted", "forest", "stack"]
        )
        cell_key = (
            rng.randint(140, 142),
            maybe_corrupt(random_code(rng.choice(_WAREHOUSES)), _INVALID_CODES[1:]),
            random_code(item),
            variant,
        )
        issued_at = EXPORTED_AT + timedelta(days=rng.randrange(2))
        model_name = maybe_corrupt(model, ["", "Ridge", "лес/2 *", "007"], 0.05)
        return (
            model_name,
            issued_at,
            *cell_key,
            maybe_corrupt(rng.gauss(1, 2), _INVALID_NUMBERS),
        )

    def generate_export_files(make_row, separators):
        export_rows = []
        for index, sep in enumerate(separators):
            lines = [_format_csv_line(make_row(), sep) for _ in range(30)]
            lines += [
                "",
                "Итого: 30",
                lines[0],
                lines[1] + sep,
                lines[2].partition(sep)[0],
            ]
            file_rows = make_export_lines(
                f"file_{index}.csv",
                lines,
                f"\ufeffa{sep}b",
                EXPORTED_AT + timedelta(days=index // 2),
            )
            export_rows += file_rows[index % 2 :] + file_rows[1:9]
        return export_rows

    orders = [generate_order(15, 144) for _ in range(1300)] + [
        generate_order(136, 143) for _ in range(200)
    ]
    orders += [
        (timestamp, "НМ7", 0, "СК3", 1.0)
        for timestamp in ("31.12.2018 0:0:0", "1.1.2021 23:59:59", "1.1.1900 0:00:00")
    ]
    orders += [order(60, 3, 508, 0.1, variant=1)] * 750
    receipts = [generate_receipt() for _ in range(300)] + [make_receipt(4)] * 150
    rng.shuffle(orders)
    rng.shuffle(receipts)
    return {
        "order_log": orders,
        "receipt_log": receipts,
        "item_catalog": [
            generate_catalog_entry(*sku) for sku in _SKUS[:8] * 2 + [(14, 6), (99, 1)]
        ]
        + [("НМ12", 1, 17, 1, 10_000.0), ("НМ13", 1, 17, 4, -5.0)],
        "delivery_times": [
            generate_delivery_time(warehouse, manufacturer)
            for warehouse in _WAREHOUSES[:3] * 2 + [55]
            for manufacturer in (0, 17, 19, None)
        ],
        "issued_forecasts": [generate_forecast() for _ in range(700)],
        "order_files": generate_export_files(lambda: generate_order(128, 148), ";;;"),
        "receipt_files": generate_export_files(generate_receipt, ";;"),
        "catalog_files": generate_export_files(
            lambda: generate_catalog_entry(
                rng.choice([7, 10, 508, 600]), rng.randrange(3)
            ),
            ",;;",
        ),
    }


def _format_csv_line(values: Sequence, separator: str) -> str:
    fields = [
        "" if value is None else str(value).replace("\n", "").replace("\r", "")
        for value in values
    ]
    quoted = [
        (
            '"' + field.replace('"', '""') + '"'
            if separator in field or '"' in field
            else field
        )
        for field in fields
    ]
    return separator.join(quoted)
