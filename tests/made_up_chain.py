"""Synthetic test data for a small grocery chain, with many deliberately corrupt values.

Sales follow a known model: a base level per series, seasonality, a promotion effect that is
stronger in the fourth quarter, and noise. Only some days of each week have a column, which keeps
the table narrow.
"""

import math
import random
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.functions.metrics import METRICS
from shelfcast.sources.schemas import TABLE_SCHEMAS

FIRST_DAY = date(2012, 9, 1)
N_DAYS = 500
N_SALES_DAYS = 464
PROMO_EFFECT = 1.5

# The calendar is missing one full week and one single day; sales are missing a different week.
MISSING_DAYS = {*range(151, 158), 200}
UNREPORTED_DAYS = set(range(242, 249))

# Store ID, state ID, and the first and last fiscal week (zero-based) with prices for the store.
STORES = [
    ("CA_1", "CA", 0, 99),
    ("CA_2", "CA", 0, 40),
    ("TX_1", "TX", 0, 99),
    ("TX_2", "TX", 30, 99),
    ("tx_1", "TX", 0, 99),
    ("WI_1", "WI", 0, 99),
    ("WI_Öst", "WI", 54, 99),
    ("NV_1", "NV", 0, 99),
]
DEPARTMENTS = {"FOODS_A": "FOODS", "FOODS_B": "FOODS", "HOME 'B'": "HOME"}
SPECIAL_CHARS_TEXT = ' Fête, "XL" \\ #1\nline two\r '

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    TABLE_SCHEMAS["saved_results"]["holdout_metrics"]: pa.struct(
        dict.fromkeys(METRICS, pa.float64())
    ),
}
_NOON = datetime(2013, 12, 10, 12)


def to_arrow_table(
    name: str, rows: list[tuple], extra_columns: dict[str, str] | None = None
) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema and any extra columns."""
    types = TABLE_SCHEMAS[name] | (extra_columns or {})
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in types.items()})
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], schema
    )


def write(data_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    """Write each table to a Parquet file in ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables_by_name.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@cache
def tables() -> dict[str, pa.Table]:
    """Return all synthetic input tables, keyed by table name."""
    rng = random.Random(7)
    days = [n for n in range(1, N_SALES_DAYS + 1) if n <= 6 or n % 7 in (1, 5)]
    days = [n for n in days if n not in UNREPORTED_DAYS]
    sales, prices = _generate_sales_and_prices(rng, days)
    day_column_types = {f"d_{n}": "bigint" for n in (*days, 9999)}
    return {
        "retail_calendar": to_arrow_table(
            "retail_calendar", make_calendar_rows(FIRST_DAY, N_DAYS, MISSING_DAYS)
        ),
        "sales_wide": to_arrow_table("sales_wide", sales, day_column_types),
        "sell_prices": to_arrow_table("sell_prices", prices),
        "sales_feed": to_arrow_table("sales_feed", _generate_feed_rows(rng, sales)),
        "price_file_lines": to_arrow_table(
            "price_file_lines", _generate_price_csv_lines()
        ),
        "discount_scenarios": to_arrow_table("discount_scenarios", _scenarios(rng)),
        "saved_predictions": to_arrow_table("saved_predictions", _predictions(rng)),
        "saved_results": to_arrow_table("saved_results", _generate_result_rows(rng)),
    }


def make_calendar_rows(
    first_day: date, n_days: int, missing_days: set[int] = frozenset()
) -> list[tuple]:
    """Build calendar rows labelled from ``d_1``, with fiscal week 100 starting on ``first_day``."""
    events = {
        3: ("Fair", None),
        11: (None, SPECIAL_CHARS_TEXT),
        17: ("", ""),
        24: (" ", "Two"),
    }
    rows = []
    for n in sorted(set(range(1, n_days + 1)) - missing_days):
        day = first_day + timedelta(n - 1)
        event_1, event_2 = events.get(n % 40, (None, None))
        snap_flags = [
            int(day.day <= 10),
            int(day.day % 3 == 0),
            int(5 <= day.day <= 14),
        ]
        date_parts = [f"{day:%A}", (n - 1) % 7 + 1, day.month, day.year]
        rows.append(
            (
                day,
                f"d_{n}",
                100 + (n - 1) // 7,
                *date_parts,
                event_1,
                None,
                event_2,
                None,
                *snap_flags,
            )
        )
    return rows


def _generate_sales_and_prices(
    rng: random.Random, days: list[int]
) -> tuple[list[tuple], list[tuple]]:
    items = [
        (f"{dept}-{n}", dept, cat)
        for dept, cat in DEPARTMENTS.items()
        for n in range(3)
    ]
    items += [
        (SPECIAL_CHARS_TEXT * 12, "FOODS_A", "FOODS"),
        ("launched late", "FOODS_A", "FOODS"),
        ("sold once early", "FOODS_B", "FOODS"),
        ("no department", None, "FOODS"),
        ("no category", "FOODS_B", None),
    ]
    store_specific_items = {
        "CA_1": [("slow seller", "GARDEN", "LEISURE")],
        "WI_1": [("miscategorised", "FOODS_B", "DELI")],
        "TX_1": [(f"bulk-{n}", "FOODS_A", "FOODS") for n in range(36)],
    }
    sales, prices = [], []
    for store, state, first_week, last_week in STORES:
        for item, dept, cat in items + store_specific_items.get(store, []):
            promo_rate = 0.01 if item.startswith("bulk") else 0.12
            discounts = [
                rng.choice([0.04, 0.05, 0.2, 0.3]) * (rng.random() < promo_rate)
                for _ in range(75)
            ]
            regular_price = rng.choice([1.0, 2.0, 7.0])
            for week in range(first_week, min(last_week + 1, len(discounts))):
                prices += _generate_noisy_prices(
                    rng,
                    (store, item, 100 + week),
                    regular_price * (1 - discounts[week]),
                )
            base_level = 0.7 if item == "slow seller" else rng.uniform(8, 40)
            units = [
                _units(rng, item, store, n, base_level, discounts[(n - 1) // 7])
                for n in days
            ]
            sales.append((f"{item}@{store}", item, dept, cat, store, state, *units, 5))
    sales.append(
        (
            "unpriced",
            "unpriced",
            "FOODS_A",
            "FOODS",
            "CA_1",
            "CA",
            *[1] * len(days),
            None,
        )
    )
    prices += [("CA_1", "never sold", 100 + week, 3.0 - week) for week in range(3)]
    prices += [("CA_1", "", 100, 1.0), ("closed", "only bad prices", -7, math.nan)]
    prices += [prices[40]] * (len(prices) // 2)
    rng.shuffle(prices)
    return sales, prices


def _generate_noisy_prices(rng: random.Random, key: tuple, price: float) -> list[tuple]:
    defects = [
        [],
        [None],
        [math.nan],
        [math.inf, price],
        [0.0],
        [-1.0, price],
        [price, price * 2],
    ]
    values = rng.choice(defects) if rng.random() < 0.03 else [price]
    return [(*key, value and round(value, 2)) for value in values]


def _units(
    rng: random.Random,
    item: str,
    store: str,
    day_number: int,
    base_level: float,
    discount: float,
):
    day = FIRST_DAY + timedelta(day_number - 1)
    if day < date(2013, 1, 1) and item in ("launched late", "sold once early"):
        return int((item, store, day_number) == ("sold once early", "CA_1", 1))
    if rng.random() < 0.01:
        return rng.choice([None, -3])
    log_effect = PROMO_EFFECT * discount * (
        3 if day.month >= 10 else 1
    ) + 0.1 * math.sin(day_number / 58)
    return int(
        base_level
        * math.exp(log_effect + rng.gauss(0, 0.05 if base_level > 1 else 0.9))
    )


def _generate_feed_rows(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    records = []
    for row in sales[::2]:
        is_mostly_zero = rng.random() < 0.4
        for n in range(N_SALES_DAYS + 1, N_SALES_DAYS + 23):
            for _ in range(rng.choices([0, 1, 2, 3], [1, 40, 5, 1])[0]):
                units = (
                    0 if is_mostly_zero and rng.random() < 0.97 else rng.randint(-1, 9)
                )
                records.append((*row[1:6], f"d_{n}", units))
        records += [
            (*row[1:6], d, 4)
            for d in ("d_400", "d_243", "d_200", "D_470", " d_470", None)
        ]
        records.append((*row[1:6], "d_470", None))
    records += [
        ("launched late", None, None, "WI_1", "WI", "d_9", 2),
        ("sold once early", None, None, "CA_1", "CA", "d_1", 0),
        ("not listed", "FOODS_A", "FOODS", "CA_1", "CA", "d_499", 1),
    ]
    rng.shuffle(records)
    rows = [
        (n, *r, _NOON + timedelta(microseconds=rng.randrange(3)))
        for n, r in enumerate(records)
    ]
    return rows + rows[:50]


def _generate_price_csv_lines() -> list[tuple]:
    header = "store_id,item_id,wm_yr_wk,sell_price"
    prices = ["2.49", "", "NaN", "-2.49", "0"]
    prices += ["nan", "$2.49", '"2,49"', "2.", ".5", "1e3", " 2", "٢"]
    files = {
        "plain.csv": [
            header,
            *[f"S,I,101,{price}" for price in prices],
            *[
                f"S,I,{week},1"
                for week in ("", "1x", "-1", "007", "1234567890", "101\n")
            ],
            *[
                None,
                "",
                header,
                "S,I,101",
                "S,I,101,1,",
                ",I,101,1",
                'S,"",101,1',
                " S , I ,101,1",
            ],
            *[
                'S,"open,101,1',
                'S,"a"b,101,1',
                'S,a"b,101,1',
                "S,I,101,1\r\r",
                "S,I,101,1\n",
            ],
            'S,"' + 'very ""long"", ' * 20_000 + '",101,1',
        ],
        "quoted.csv": [
            '"sell_price","wm_yr_wk","item_id","store_id"\r',
            *['"1.5","102","Größe ""XL"", blue","S"\r'] * 2,
            '"","102","""","S"\r',
        ],
        "wrong header.csv": ["store_id,item_id,week,sell_price", "S,I,101,1"],
        "repeated heading.csv": ["store_id,store_id,wm_yr_wk,sell_price", "S,I,101,1"],
        "null header.csv": [None, "S,I,101,1"],
    }
    lines = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    return [
        (n, *line) for n, line in enumerate([*lines, ("headless.csv", 2, "S,I,101,1")])
    ]


def _scenarios(rng: random.Random) -> list[tuple]:
    series_keys = [
        (dept, store) for dept in (*DEPARTMENTS, "GARDEN") for store, *_ in STORES
    ]
    scenarios = [
        (
            *key,
            [rng.choice([0.0, 0.05, 0.1, 0.3]) for _ in range(rng.choice([1, 4, 13]))],
        )
        for key in series_keys * 2
    ]
    edge_cases = [
        None,
        [],
        [0.1, None],
        [math.nan],
        [-0.1],
        [15.0],
        [1.0] * 52,
        [0.0] * 4,
        [0.0] * 4,
    ]
    scenarios += [("FOODS_A", "TX_1", schedule) for schedule in edge_cases]
    scenarios += [
        (None, "CA_1", [0.1]),
        ("foods_a", "CA_1", [0.1]),
        ("X", "Y", None),
        ("X", "Y", []),
    ]
    return [
        (n, *scenario, _NOON + timedelta(hours=n))
        for n, scenario in enumerate(scenarios)
    ]


def _predictions(rng: random.Random) -> list[tuple]:
    rows = []
    for save_id in rng.sample(range(100), 40):
        model = rng.choice(["prior_linear", "prior_poly", "planner", "Planner"])
        store = rng.choice(STORES[2:])[0]
        saved_at = _NOON + timedelta(hours=rng.randrange(5))
        last_week = date(2013, 12, 10) - timedelta(weeks=rng.randrange(8))
        for dept in list(DEPARTMENTS)[: 2 if model == "planner" else 3]:
            for week_offset in range(12):
                values = [rng.gauss(5, 0.5), None, math.nan, -math.inf]
                (value,) = rng.choices(values, [30, 2, 1, 1])
                week = last_week - timedelta(weeks=week_offset)
                rows.append((save_id, model, week, dept, store, value, saved_at))
    return rows + rows[:30]


def _generate_result_rows(rng: random.Random) -> list[tuple]:
    payloads = [
        '{"alpha": 10, "fit": true, "note": "r\\u00e9v \\"B\\"\\n", "quoted": "1.5", "none": null}',
        '{\n "a": 1,\n "a": -2e-3, "A": false, "list": [1, {"x": 1, "x": 2}], "": {}}',
        *["{}", "", '{"cut": 0.', '{"a": 1} trailing', "[1]", "null", "{'a': 1}", None],
    ]
    records = [(f"text {n}", 0, payloads[0]) for n in range(len(payloads))]
    records += [(f"text {n}", 1, payload) for n, payload in enumerate(payloads)]
    records += [
        (rng.choice(["m", "M", "m "]), rng.randrange(3) * 10**9, rng.choice(payloads))
        for _ in range(40)
    ]
    rows = []
    for result_id, (model, microseconds, payload) in zip(
        rng.sample(range(1000), len(records)), records
    ):
        values = [
            rng.choice([rng.random(), 7.0001, 7.0004, None, math.inf]) for _ in METRICS
        ]
        metrics = None if rng.random() < 0.2 else dict(zip(METRICS, values))
        rows.append(
            (
                result_id,
                model,
                _NOON + timedelta(microseconds=microseconds),
                metrics,
                payload,
            )
        )
    return rows
