"""A small synthetic marketplace dataset with many instances of each kind of data quality issue.

Keys are skewed: about a third of the randomly drawn keys of each kind are a single hot key.
Values have low cardinality, so ties are common.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillhouse.schemas import TABLE_SCHEMAS

ZIPS = [
    "1310",
    "01310",
    "999",
    "20040",
    "20041",
    "30110",
    "69900",
    "12345678",
    "",
    None,
]
STATES = ["SP", "SP", "RJ", "AC", "MG", None]

# Deliberately includes misspellings and encoding errors.
CITIES = [
    "São Paulo",
    "sa\N{COMBINING TILDE}o paulo",
    "\tSAO PAULO\N{NO-BREAK SPACE}",
    "sa£o paulo",
    "saopaulo",
    "sao paolo",
    "sao paolos",
    " SP ",
    "rj",
    "Rio de Janeiro",
    "rio de janiero",
    "BH",
    "sbc",
    "2º distrito",
    "d´água",
    "04482",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "sem data",
    "2024",
    "2024-02-30 10:00:00",
    "2024-03-01 25:00:00",
    "0000-00-00 00:00:00",
    "01/03/2024 10:00",
    " 2024-03-01",
    "2024-03-01T10:00:00",
]
MESSAGES = [
    None,
    None,
    "",
    "  ",
    "NA",
    "\\N",
    'disse "ótimo", voltou\r\ne sumiu \\',
    "chegou cedo\nentrega rápida 👍🏽",
    "entrega atrasou. " * 500,
]
AMOUNTS = [None, *map(Decimal, ["0.00", "-5.00", "10.00", "10.00", "19.99", "250.50"])]
MEASUREMENTS = [None, math.nan, 0.0, -1.0, *map(float, range(1, 40))]
STATUSES = [
    "delivered",
    "delivered",
    " Delivered\t",
    "approved",
    "SHIPPED",
    "canceled",
    None,
]

# This local time does not exist in America/New_York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def generate_dirty_marketplace(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_skewed_key(prefix: str, cardinality: int) -> str:
        return (
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality):03d}"
        )

    def to_raw_timestamp(ts: datetime) -> str | None:
        return (
            choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.12
            else str(choice([ts, ts, ts.date()]))
        )

    def get_purchase_time(order_id: str) -> datetime:
        return DST_GAP_TIMESTAMP + timedelta(days=3 * (int(order_id[1:]) // 2) - 30)

    def make_order(order_id: str) -> tuple:
        purchased_at = get_purchase_time(order_id) + timedelta(
            days=choice([0] * 9 + [45])
        )
        stage_times = (
            purchased_at + timedelta(hours=choice([-1, 23, 24, 100, 300]))
            for _ in range(4)
        )
        return (
            order_id,
            make_skewed_key("c", 70),
            choice(STATUSES),
            to_raw_timestamp(purchased_at),
            *map(to_raw_timestamp, stage_times),
        )

    def make_review() -> tuple:
        order_id = make_skewed_key("o", 150)
        timestamps = (
            get_purchase_time(order_id) + timedelta(hours=choice([23, 24, 192, 193]))
            for _ in range(2)
        )
        score = choice([None, 0, 1, 2, 3, 4, 5, 5, 9])
        review_id = make_skewed_key("r", 150)
        title = choice([None, "Bom"])
        return (
            review_id,
            order_id,
            score,
            title,
            choice(MESSAGES),
            *map(to_raw_timestamp, timestamps),
        )

    def make_order_update(update_id: int) -> tuple:
        changed_at = DST_GAP_TIMESTAMP + timedelta(
            hours=choice([0, 1, 72, 73, 144, 200])
        )
        logged_at = changed_at + timedelta(hours=choice([0, 24, 25, 600]))
        return (
            update_id,
            changed_at,
            logged_at,
            *make_order(f"o{3 * int(make_skewed_key('', 50)):03d}"),
        )

    def make_coordinate(low: float, high: float) -> float | None:
        edge_cases = [None, math.nan, low, high, low - 0.01, high + 0.01]
        return (
            choice(edge_cases)
            if rng.random() < 0.1
            else (low + high) / 2 + choice([0, 0.25, 0.5, 1])
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), len(rows) * 6 // 5
        )

    def make_address() -> tuple:
        return choice([*ZIPS, "55555"]), choice(CITIES), choice(STATES)

    def make_order_item() -> tuple:
        foreign_keys = (
            choice([None] + [make_skewed_key(prefix, cardinality)] * 15)
            for prefix, cardinality in (("p", 45), ("s", 25))
        )
        order_id = make_skewed_key("o", 150)
        return (
            order_id,
            choice([1, 2, 3]),
            *foreign_keys,
            to_raw_timestamp(get_purchase_time(order_id)),
            choice(AMOUNTS),
            choice(AMOUNTS),
        )

    def make_payment() -> tuple:
        payment_type = choice(
            ["credit_card", "voucher", "not_defined", "Voucher", None]
        )
        return (
            make_skewed_key("o", 150),
            choice([1, 2]),
            payment_type,
            choice([None, 0, 1, 6]),
            choice(AMOUNTS),
        )

    def make_product(index: int) -> tuple:
        category = choice(
            ["cama", "mesa", "banho", "jardim", "sem_nome", "unknown", None]
        )
        return (
            f"p{index:03d}",
            category,
            choice([None, 40]),
            300,
            *rng.choices(MEASUREMENTS, k=4),
        )

    geolocations = [
        (
            choice(ZIPS),
            make_coordinate(-34.0, 5.0),
            make_coordinate(-74.0, -35.0),
            choice(CITIES),
            choice(STATES),
        )
        for _ in range(300)
    ]
    tables = {
        "raw_customers": [
            (f"c{n:03d}", make_skewed_key("u", 40), *make_address()) for n in range(60)
        ],
        "raw_geolocation": [
            (3 * n, *row) for n, row in enumerate(add_duplicates(geolocations))
        ][::-1],
        "raw_sellers": [(f"s{n:03d}", *make_address()) for n in range(1, 20)]
        + [("s000", *[None] * 3)],
        "raw_category_translation": [
            ("cama", "home"),
            ("mesa", "home"),
            ("banho", "bath"),
            ("sem_nome", None),
            ("neve", "snow"),
        ],
        "raw_products": [make_product(n) for n in range(40)],
        "raw_orders": [make_order(f"o{n:03d}") for n in range(130)],
        "raw_order_items": add_duplicates([make_order_item() for _ in range(300)]),
        "raw_payments": add_duplicates([make_payment() for _ in range(200)]),
        "raw_reviews": add_duplicates([make_review() for _ in range(250)]),
        "order_updates": add_duplicates([make_order_update(n) for n in range(250)]),
    }
    sources = ["reviews", "order_items", "customers"] * 5
    tables["csv_drops"] = [
        (
            file_id,
            source,
            _generate_malformed_csv(rng, f"raw_{source}", tables[f"raw_{source}"]),
        )
        for file_id, source in enumerate(sources)
    ] + [
        (100, "order_items", ""),
        (101, "order_items", "price\n"),
        (102, "odd/name +%", "a\n01"),
    ]
    return tables


def _generate_malformed_csv(rng: random.Random, table: str, rows: list[tuple]) -> str:
    """Serialize sampled rows as CSV with shuffled, missing and extra columns and wrong field counts."""
    columns = [*TABLE_SCHEMAS[table], "export_batch"]
    header = rng.sample(columns, len(columns) - rng.randrange(2))
    records = [header]
    for row in rng.sample(rows, 25):
        values = dict(zip(columns, (*row, "007"), strict=True))
        fields = [
            rng.choice([values[column]] * 20 + ["N/A", "12,50", " 3"])
            for column in header
        ]
        records.append(rng.choice([fields] * 6 + [fields[:3], [*fields, ""], []]))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows(records)
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])
