"""Required columns and data types for each input table."""

from collections.abc import Iterable, Mapping

from shelfcast.errors import MissingColumnError
from shelfcast.functions.literals import quoted
from shelfcast.functions.metrics import METRICS

# The wide sales table has one column per day; the calendar has one SNAP benefit flag per state.
DAY_PREFIX = "d_"
BENEFIT_PREFIX = "snap_"

ITEM_COLUMNS = ["item_id", "dept_id", "cat_id", "store_id", "state_id"]
ITEM_KEY = ["store_id", "item_id"]
SERIES_KEY = ["dept_id", "store_id"]
PANEL_KEY = [*SERIES_KEY, "week_start"]

_ITEM_TYPES = dict.fromkeys(ITEM_COLUMNS, "string")

TABLE_SCHEMAS = {
    "retail_calendar": {
        "cal_date": "date",
        "d": "string",
        "wm_yr_wk": "int",
        "weekday": "string",
        "wday": "int",
        "cal_month": "int",
        "cal_year": "int",
        "event_name_1": "string",
        "event_type_1": "string",
        "event_name_2": "string",
        "event_type_2": "string",
        "snap_ca": "int",
        "snap_tx": "int",
        "snap_wi": "int",
    },
    "sales_wide": {"id": "string", **_ITEM_TYPES},
    "sales_long": {**_ITEM_TYPES, "d": "string", "units": "bigint"},
    "sell_prices": {
        "store_id": "string",
        "item_id": "string",
        "wm_yr_wk": "int",
        "sell_price": "double",
    },
    "sales_feed": {
        "report_id": "bigint",
        **_ITEM_TYPES,
        "d": "string",
        "units": "bigint",
        "received_at": "timestamp_ntz",
    },
    "price_file_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "discount_scenarios": {
        "scenario_id": "bigint",
        "dept_id": "string",
        "store_id": "string",
        "discount_schedule": "array<double>",
        "submitted_at": "timestamp_ntz",
    },
    "saved_predictions": {
        "save_id": "bigint",
        "model_name": "string",
        "week_start": "date",
        "dept_id": "string",
        "store_id": "string",
        "pred_log": "double",
        "saved_at": "timestamp_ntz",
    },
    "saved_results": {
        "result_id": "bigint",
        "model_name": "string",
        "saved_at": "timestamp_ntz",
        "holdout_metrics": "struct<"
        + ", ".join(f"{name}: double" for name in METRICS)
        + ">",
        "params_json": "string",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def get_day_columns(columns: Iterable[str]) -> list[str]:
    """Return the names of the per-day columns in a wide sales table."""
    return [name for name in columns if name.startswith(DAY_PREFIX)]


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError`` listing any required columns missing from ``source``."""
    present = set(columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks the column(s) {', '.join(missing)}")
