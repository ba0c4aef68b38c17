"""Export lead-time statistics per manufacturer and warehouse from raw goods receipts."""

import logging

from pyspark.sql import DataFrame

from shelfcast.names import DELIVERY
from shelfcast.operators.columns import aggregate
from shelfcast.operators.lead_times import (
    ROUTE_STRING_COLUMNS,
    STATISTIC_TYPES,
    arrived_in_months_sql,
    build_lead_time_histogram,
    lead_time_aggregates,
    parse_receipt_times,
)
from shelfcast.session import materialize_and_observe
from shelfcast.settings import ArrivalMonths
from shelfcast.sources.stored import StoredTable

log = logging.getLogger(__name__)

REPORT_SCHEMA = {**dict.fromkeys(ROUTE_STRING_COLUMNS, "string"), **STATISTIC_TYPES}


def export_lead_times(
    receipts_df: DataFrame, output: str, months: ArrivalMonths = ArrivalMonths()
) -> StoredTable:
    """Overwrite the JSON Lines files under `output` with lead-time statistics for receipts that arrived in `months`.

    Routes are grouped by their raw names and codes, without normalisation. The export's metadata
    records how many receipts were excluded for a missing or unparseable timestamp.
    """
    parsed_df = parse_receipt_times(receipts_df).where(
        f"{DELIVERY} IS NULL OR {arrived_in_months_sql(months)}"
    )
    missing_time_expr = f"coalesce(sum(if({DELIVERY} IS NULL, frequency, 0)), 0)"
    histogram_df, missing_time_count = materialize_and_observe(
        build_lead_time_histogram(parsed_df, ROUTE_STRING_COLUMNS), missing_time_expr
    )
    log.info("%d receipts have a missing or unreadable time", missing_time_count)
    report_df = aggregate(
        histogram_df.na.drop(), ROUTE_STRING_COLUMNS, lead_time_aggregates()
    )
    report_table = StoredTable(
        receipts_df.sparkSession, output, REPORT_SCHEMA, file_format="json"
    )
    return report_table.replace(
        report_df, {"receipts_without_time": missing_time_count}
    )
