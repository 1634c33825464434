"""Source table builders for tests. All users, orders and sessions are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from unicodedata import normalize

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so evaluating it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def append_source_file(source_dir, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a source table. Columns missing from a row are written as null."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in TABLES[table].items()}
    )
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_source_tables(source_dir, **tables: list[dict]) -> str:
    """Write all five source tables, leaving omitted tables empty."""
    for table in TABLES:
        append_source_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def parse_timestamp(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def make_order_item(
    line_id,
    order_id,
    user_id,
    product_id,
    timestamp,
    price=10.0,
    status="Complete",
    **overrides,
) -> dict:
    keys = {
        "id": line_id,
        "order_id": order_id,
        "user_id": user_id,
        "product_id": product_id,
    }
    return (
        keys
        | {
            "created_at": parse_timestamp(timestamp),
            "sale_price": price,
            "status": status,
        }
        | overrides
    )


def change(update_id, timestamp, updated_item: dict, deleted=False) -> dict:
    return {
        "update_id": update_id,
        "updated_at": parse_timestamp(timestamp),
        "is_deleted": deleted,
    } | updated_item


def make_session_events(
    session_id,
    *steps: tuple[str | None, float],
    browser="Chrome",
    source="Email",
    user_id=None,
) -> list[dict]:
    """Build session events from (event type, offset in seconds) pairs. Use ``assign_event_ids`` to add IDs."""
    session = {
        "session_id": session_id,
        "browser": browser,
        "traffic_source": source,
        "user_id": user_id,
    }
    start = parse_timestamp("2024-03-10 01:00")
    return [
        session
        | {"event_type": event_type, "created_at": start + timedelta(seconds=offset)}
        for event_type, offset in steps
    ]


def assign_event_ids(*sessions: list[dict]) -> list[dict]:
    return [
        event | {"id": event_id}
        for event_id, event in enumerate(
            event for events in sessions for event in events
        )
    ]


def make_example_tables() -> dict[str, list[dict]]:
    """Build tables small enough to verify by hand. The latest valid date is 2024-06-30; the cutoff is 2024-04-01."""
    countries = ["Brasil", "Brazil", "Deutschland", "China", "China", "Japan"]
    return {
        "products": [
            {"id": product_id, "category": category}
            for product_id, category in enumerate("ABC", start=1)
        ],
        "users": [
            {
                "id": user_id,
                "country": country,
                "age": None if user_id == 5 else 30,
                "gender": "F",
                "traffic_source": "Ad",
            }
            for user_id, country in enumerate(countries, start=1)
        ],
        "order_items": [
            make_order_item(1, 10, 1, 1, "2024-01-31 23:00", 10.0),
            make_order_item(
                2,
                10,
                1,
                2,
                "2024-01-31 23:00",
                20.0,
                "Returned",
                returned_at=parse_timestamp("2024-04-05"),
            ),
            make_order_item(3, 11, 1, 1, "2024-02-01 01:00", 30.0),
            make_order_item(4, 12, 1, 3, "2024-06-30 12:00", 40.0),
            make_order_item(5, 20, 2, 1, "2024-01-10 12:00", 5.0),
            make_order_item(6, 20, 2, 2, "2024-01-10 12:00", 5.0),
            make_order_item(7, 20, 2, 2, "2024-01-10 12:00", 5.0),
            make_order_item(8, 30, 3, 1, "2024-03-31 23:30", 50.0),
            make_order_item(9, 30, 3, 3, "2024-04-01 00:30", 25.0),
            make_order_item(10, 40, 4, 3, "2024-05-15 12:00", 60.0),
            make_order_item(11, 50, 5, 2, "2024-02-20 12:00", 8.0),
            make_order_item(12, 60, 6, 1, "2024-12-31 12:00", 999.0, "Cancelled"),
            make_order_item(13, 61, 6, 1, "2024-12-31 12:00", 999.0, None),
            make_order_item(14, 62, 6, 99, "2024-12-31 12:00", 999.0),
        ],
        "web_events": assign_event_ids(
            make_session_events("s1", ("product", 0), ("cart", 10), ("purchase", 30)),
            make_session_events("s2", ("purchase", 0)),
            make_session_events("s3", ("product", 0), ("product", 5)),
            make_session_events("s3", ("home", 9), browser="Safari"),
        ),
    }


def make_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate random tables with nulls, duplicates, orphaned foreign keys, edge-case strings, ties and skewed keys."""
    rng = random.Random(seed)
    # Deliberate edge cases: quotes, commas, line breaks, leading and trailing spaces, and NFC and NFD forms.
    categories = [
        "Hats",
        "hats",
        " Hats ",
        'Heels 3", up',
        "back\\slash",
        "",
        "浴衣",
        "\U0001f9e6",
        "～",
        None,
    ]
    countries = [
        "Brasil",
        "Brazil",
        "brasil",
        "Deutschland",
        "Germany ",
        "",
        "A, B",
        "two\r\nlines",
        "#1",
        None,
    ]
    countries += [normalize("NFC", "é"), normalize("NFD", "é"), "it's"]

    def maybe_null(value, null_rate=0.05):
        return None if rng.random() < null_rate else value

    def make_random_item(
        line_id: int, order_id: int, user_id: int, timestamp: datetime
    ) -> dict:
        return {
            "id": line_id,
            "order_id": order_id,
            "user_id": maybe_null(
                user_id if rng.random() < 0.95 else rng.randrange(420), 0.02
            ),
            "product_id": maybe_null(rng.choice([1, rng.randrange(64)]), 0.02),
            "status": rng.choice(
                ["Complete"] * 8
                + ["Returned", "Cancelled", "cancelled", "Cancelled ", None]
            ),
            "created_at": timestamp + timedelta(days=rng.choice([0] * 8 + [1, 40])),
            "shipped_at": (
                timestamp + timedelta(hours=line_id % 50 - 5) if line_id % 7 else None
            ),
            "delivered_at": (
                timestamp + timedelta(minutes=line_id * 37 % 9000)
                if line_id % 5
                else None
            ),
            "returned_at": maybe_null(
                timestamp + timedelta(days=rng.randrange(120)), 0.85
            ),
            "sale_price": maybe_null(
                rng.choice([19.99, 0.0, -5.25] + [rng.randrange(100, 30000) / 100] * 9)
            ),
        }

    order_items = []
    for order_id in range(900):
        user_id = 7 if rng.random() < 1 / 3 else rng.randrange(420)
        span_days = 500 if user_id == 7 else 20 * (user_id % 11)
        timestamp = parse_timestamp("2024-01-01") + timedelta(
            days=user_id + rng.uniform(0, span_days)
        )
        for _ in range(120 if order_id == 5 else rng.choice([1, 1, 1, 2, 2, 3, 5])):
            order_items.append(
                make_random_item(len(order_items), order_id, user_id, timestamp)
            )

    updates = []
    for update_id in range(400):
        original_item = rng.choice(order_items[:250])
        timestamp = original_item["created_at"] + timedelta(
            days=rng.choice([0, 0, -200, 300])
        )
        line_id = (
            original_item["id"] if rng.random() < 0.8 else 100_000 + rng.randrange(40)
        )
        updated_item = make_random_item(
            line_id,
            original_item["order_id"],
            rng.choice([original_item["user_id"], rng.randrange(420)]),
            timestamp,
        )
        updates.append(
            change(
                update_id,
                f"2025-08-0{rng.randint(1, 3)}",
                updated_item,
                deleted=rng.random() < 0.2,
            )
        )

    events = []
    for session_index in range(500):
        session_id = (
            "endless"
            if rng.random() < 1 / 3
            else maybe_null(rng.choice([f"s{session_index}"] * 20 + [""]))
        )
        channel = {
            "source": rng.choice(["Email", "Ad", "ad", "", None]),
            "browser": rng.choice([*"ABCDE", None]),
        }
        start_offset = rng.randrange(20) * 40_000
        for _ in range(rng.randint(1, 9)):
            event_type = rng.choice(
                ["product", "cart", "purchase"] * 3
                + ["home", "PURCHASE", "cart ", None]
            )
            step = (event_type, start_offset + rng.choice([0, 1.5, 60, 7200, 90_000]))
            events.append(
                make_session_events(
                    session_id,
                    step,
                    user_id=maybe_null(rng.randrange(420), 0.6),
                    **channel,
                )
            )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + rng.sample(rows, len(rows) // 20) + [rows[3]] * 30
        return rng.sample(rows_with_duplicates, len(rows_with_duplicates))

    return {
        "order_items": add_duplicates(order_items),
        "order_item_updates": add_duplicates(updates),
        "web_events": add_duplicates(assign_event_ids(*events)),
        "products": [
            {
                "id": product_id,
                "category": categories[product_id % len(categories)],
                "department": ["Women", "Men", None][product_id % 3],
                "brand": ["Acme", "acme", "", None][product_id % 4],
                "cost": product_id * 125 / 100 if product_id % 7 else None,
            }
            for product_id in range(60)
        ],
        "users": [
            {
                "id": user_index,
                "country": rng.choice(countries),
                "age": maybe_null(rng.choice([-1, 25, 40, 999])),
                "gender": maybe_null(rng.choice("FMX")),
                "traffic_source": maybe_null(rng.choice(["Search", "Email", ""])),
                "created_at": maybe_null(
                    parse_timestamp("2024-01-01")
                    + timedelta(days=user_index + rng.uniform(-40, 10))
                ),
            }
            for user_index in range(400)
        ],
    }
