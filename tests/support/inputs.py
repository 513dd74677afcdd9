"""Builders for raw test inputs. All values are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.schemas import INPUT_SCHEMAS
from tests.support.rows import Rows


def at(text: str) -> datetime:
    """Parse an ISO timestamp that omits the year as a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def to_epoch_millis(timestamp: datetime) -> str:
    return str(round(timestamp.replace(tzinfo=UTC).timestamp() * 1000))


def make_arrow_table(ddl: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the given DDL schema. Missing columns and struct fields default to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def make_df(spark: SparkSession, ddl: str, rows: list[dict | tuple]) -> DataFrame:
    """Build a small DataFrame from tuples or dicts. ``ddl`` is a DDL schema or the name of a raw input."""
    schema = StructType.fromDDL(INPUT_SCHEMAS.get(ddl, ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS.get(ddl, ddl), records), schema
    )


def write_inputs(folder: Path, **tables: Rows) -> str:
    """Write each input table as Parquet and return the folder path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_touch_event(
    event_id: str | None, visited_at: str, arrived_at: str | None = None, **fields: str
) -> dict:
    """Build a raw touch event record for one delivery of a visit event."""
    timestamps = {
        "event_time": to_epoch_millis(at(visited_at)),
        "event_created_at": at(arrived_at or visited_at),
    }
    return {"event_id": event_id, **timestamps, "event_data": fields}


def make_fx_quotes(fetched_at: str, non_usd_rate: float) -> Rows:
    """Build one batch of FX quotes for 1 March, with the USD rate fixed at 20."""
    rates = {"USD": 20.0, "EUR": non_usd_rate, "GBP": non_usd_rate, "MXN": non_usd_rate}
    common_fields = {"exchangedate": "01.03.2025", "fetched_at": at(fetched_at)}
    return [
        {"currency": currency, "rate": rate, **common_fields}
        for currency, rate in rates.items()
    ]


def make_card_event(
    event_id: str, arrived_at: str, order_id: str, status: str = "auth_ok"
) -> dict:
    """Build a card webhook event for a EUR 10 order."""
    return {
        "event_id": event_id,
        "event_created_at": at(arrived_at),
        "channel": "card",
        "order_json": json.dumps(
            {"order_id": order_id, "status": status, "amount": 1000, "currency": "EUR"}
        ),
    }


def make_subscription_event(event_id: str, arrived_at: str, order_id: str) -> dict:
    """Build a subscription webhook event containing one settled EUR 10 order."""
    order = {"id": order_id, "status": "settle_ok", "amount": 1000}
    return {
        "event_id": event_id,
        "event_created_at": at(arrived_at),
        "product_json": json.dumps({"name": "weekly", "currency": "EUR"}),
        "invoices_json": json.dumps({"invoice": {"orders": {order_id: order}}}),
    }


def make_store_event(
    event_id: str, event_time: str, transaction_id: str, transaction_type: str
) -> dict:
    """Build an app store webhook event whose arrival time equals its event time."""
    sale = {"platform": "ios", "product_id": "stickers", "usd_gross": "2.135"}
    timestamps = dict.fromkeys(
        ("event_time", "event_created_at", "purchase_date"),
        to_epoch_millis(at(event_time)),
    )
    return (
        {
            "event_id": event_id,
            "transaction_id": transaction_id,
            "transaction_type": transaction_type,
        }
        | sale
        | timestamps
    )
