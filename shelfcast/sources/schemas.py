"""Schema definitions and validation for the raw and stored tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shelfcast.errors import InputError

Schema = Mapping[str, str]

ORDER_FACTS: Schema = {
    "order_date": "string",
    "item_id": "string",
    "item_charac_id": "bigint",
    "warehouse_id": "string",
    "item_cnt_day": "double",
}
ORDER_LOG: Schema = {
    **ORDER_FACTS,
    "item_name": "string",
    "item_charac_name": "string",
    "warehouse_name": "string",
}
ITEM_CATALOG: Schema = {
    "item_id": "string",
    "item_charac_id": "bigint",
    "fabricator_id": "bigint",
    "item_category_id": "bigint",
    "item_price": "double",
    "item_name": "string",
    "item_charac_name": "string",
}
DELIVERY_TIMES: Schema = {
    "warehouse_id": "string",
    "fabricator_id": "bigint",
    "delivery": "double",
}
RECEIPT_LOG: Schema = {
    "fabricator_name": "string",
    "fabricator_id": "string",
    "warehouse_name": "string",
    "warehouse_id": "string",
    "reserved_at": "string",
    "received_at": "string",
}
EXPORT_LINES: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "exported_at": "timestamp_ntz",
    "line_text": "string",
}
ISSUED_FORECASTS: Schema = {
    "model_name": "string",
    "issued_at": "timestamp_ntz",
    "date_block_num": "int",
    "warehouse_id": "string",
    "item_id": "string",
    "item_charac_id": "bigint",
    "item_cnt_week": "double",
}

TABLES: Mapping[str, Schema] = {
    "order_log": ORDER_LOG,
    "item_catalog": ITEM_CATALOG,
    "delivery_times": DELIVERY_TIMES,
    "receipt_log": RECEIPT_LOG,
    "order_files": EXPORT_LINES,
    "receipt_files": EXPORT_LINES,
    "catalog_files": EXPORT_LINES,
    "issued_forecasts": ISSUED_FORECASTS,
}

CELL_KEY: Schema = {
    "date_block_num": "int",
    "warehouse_id": "bigint",
    "item_id": "bigint",
    "item_charac_id": "bigint",
}
WEEKLY_DEMAND: Schema = {
    **CELL_KEY,
    "item_cnt_day": "double",
    "item_price": "double",
    "order_lines": "bigint",
}
PANEL_CELLS: Schema = {
    **CELL_KEY,
    "item_cnt_day": "double",
    "item_price": "double",
    "fabricator_id": "bigint",
    "item_category_id": "bigint",
    "delivery": "double",
}

# Maps the source system's export headers to the column names above, where they differ.
EXPORT_HEADER_MAPPING = {
    "date": "order_date",
    "Номенклатура_Производитель": "fabricator_name",
    "Номенклатура_ПроизводительКод": "fabricator_id",
    "Склад": "warehouse_name",
    "СкладКод": "warehouse_id",
    "ДокументРезерваДатаСоздания": "reserved_at",
    "ДатаПоступленияНаСклад": "received_at",
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise InputError(
            f"{dataset_name} lacks the columns {', '.join(missing_columns)}"
        )


def enforce_schema(df: DataFrame, schema: Schema, dataset_name: str) -> DataFrame:
    """Select exactly the columns of `schema`, in order. Raise `InputError` on a missing column or type mismatch."""
    require_columns(df, schema, dataset_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {expected}"
        for name, expected in schema.items()
        if actual_types[name] != expected
    ]
    if mismatches:
        raise InputError(f"in {dataset_name}, {'; '.join(mismatches)}")
    return df.selectExpr(*schema)
