"""Declared schemas of the source tables. Timestamps have no time zone and are interpreted as UTC."""

from collections.abc import Mapping

from tillroll.errors import SchemaError

ORDER_ITEMS = {
    "id": "bigint",
    "order_id": "bigint",
    "user_id": "bigint",
    "product_id": "bigint",
    "status": "string",
    "created_at": "timestamp_ntz",
    "shipped_at": "timestamp_ntz",
    "delivered_at": "timestamp_ntz",
    "returned_at": "timestamp_ntz",
    "sale_price": "double",
}

TABLES = {
    "order_items": ORDER_ITEMS,
    "order_item_updates": {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **ORDER_ITEMS,
    },
    "products": {
        "id": "bigint",
        "category": "string",
        "department": "string",
        "brand": "string",
        "cost": "double",
        "retail_price": "double",
    },
    "users": {
        "id": "bigint",
        "country": "string",
        "state": "string",
        "city": "string",
        "age": "bigint",
        "gender": "string",
        "traffic_source": "string",
        "created_at": "timestamp_ntz",
    },
    "web_events": {
        "id": "bigint",
        "session_id": "string",
        "user_id": "bigint",
        "created_at": "timestamp_ntz",
        "traffic_source": "string",
        "browser": "string",
        "event_type": "string",
        "uri": "string",
    },
}

# Stored types that the Parquet reader converts losslessly to a declared type.
COMPATIBLE_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
    "timestamp": "timestamp_ntz",
}


def ddl(table: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[table].items()
    )


def validate_schema(table: str, actual_types: Mapping[str, str]) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has an incompatible type. Extra columns are allowed.

    Without this check, Spark would fill a missing column with nulls and every mart would be silently wrong.
    """
    errors = []
    for column, expected_type in TABLES[table].items():
        if column not in actual_types:
            errors.append(f"the column {column} is missing")
        elif expected_type not in (
            actual_types[column],
            COMPATIBLE_TYPES.get(actual_types[column]),
        ):
            errors.append(
                f"the column {column} is {actual_types[column]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"In the source table {table}, {'; '.join(errors)}.")
