"""Column names from the source ordering system, and the names derived from them."""

from collections.abc import Sequence

ORDERED_AT = "ordered_at"
WEEK = "date_block_num"
WAREHOUSE = "warehouse_id"
ITEM = "item_id"
VARIANT = "item_charac_id"
PACKED_SKU = "item_ids_char"
MANUFACTURER = "fabricator_id"
CATEGORY = "item_category_id"
PRICE = "item_price"
DELIVERY = "delivery"
LINE_COUNT = "order_lines"
SPLIT = "split"
MODEL = "model_name"
# The quantity of an order line. In weekly tables it holds the weekly total, which is the label.
QUANTITY = "item_cnt_day"
FORECAST = "item_cnt_week"
ACTUAL = "actual"
ERROR = "forecast_error"

SKU_KEY = [ITEM, VARIANT]
SERIES_KEY = [WAREHOUSE, *SKU_KEY]
CELL = [WEEK, *SERIES_KEY]
# Lead times are planned and measured per route, from a manufacturer to a warehouse.
ROUTE_KEY = [WAREHOUSE, MANUFACTURER]
CATALOG_ATTRIBUTES = [PRICE, MANUFACTURER, CATEGORY]
CATALOG_COLUMNS = [*SKU_KEY, MANUFACTURER, CATEGORY, PRICE]
ORDER_LINE_COLUMNS = [ORDERED_AT, *CELL, QUANTITY]
DEMAND_COLUMNS = [*CELL, QUANTITY, PRICE, LINE_COUNT]
PANEL_COLUMNS = [*CELL, QUANTITY, *CATALOG_ATTRIBUTES, DELIVERY]

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

BASE_MODELS = ("ridge", "boosted", "forest")
STACKED_MODEL = "stack"

# Encodings are weekly aggregates of order lines, grouped by SKU, warehouse or category.
ENCODING_KEYS = (PACKED_SKU, WAREHOUSE, CATEGORY)
ENCODING_MEASURES = ("avg_item_price", "sum_item_cnt_day", "avg_item_cnt_day")
ENCODING_COLUMNS = [
    f"{key}_{measure}" for key in ENCODING_KEYS for measure in ENCODING_MEASURES
]
LAGGED_COLUMNS = (*ENCODING_COLUMNS, QUANTITY)


def prediction_name(model: str) -> str:
    return f"{model}_pred"


def lag_name(column: str, lag: int) -> str:
    return f"{column}_lag_{lag}" if lag else column


def lag_names(
    lags: Sequence[int], columns: Sequence[str] = LAGGED_COLUMNS
) -> list[str]:
    return [lag_name(column, lag) for lag in lags for column in columns]


def feature_names(lags: Sequence[int]) -> list[str]:
    """Return the model feature columns, in the order used by every split."""
    return [
        WAREHOUSE,
        WEEK,
        MANUFACTURER,
        CATEGORY,
        DELIVERY,
        *lag_names(lags),
        *SKU_KEY,
    ]
