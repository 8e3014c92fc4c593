"""Row builders for small input tables. All listings, texts and replies are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.sources.tables import SCHEMAS

FIRST_DAY = date(2025, 2, 25)


def day(day_index: int) -> date:
    return FIRST_DAY + timedelta(days=day_index)


def at(day_index: int, hours: float = 1) -> datetime:
    """Return a UTC timestamp on the given day, defaulting to the daily run time."""
    return datetime.combine(day(day_index), time(), UTC) + timedelta(hours=hours)


def choice(value: float | None) -> dict | None:
    return (
        None
        if value is None
        else {"int" if isinstance(value, int) else "double": value}
    )


def apartment(
    row_id, day_index, slug, price=50_000, square=50, m2_price=1_000, **fields
) -> dict:
    return {
        **_build_base_listing(row_id, day_index, slug),
        "prices": [None, {"price": choice(price), "m2_price": m2_price}],
        "square": choice(square),
        "rooms": 2,
        **fields,
    }


def plot(
    row_id, day_index, slug, price=50_000, land_square=10, are_price=5_000, **fields
) -> dict:
    price_type = "long" if price and price >= 2**31 else "int"
    return {
        **_build_base_listing(row_id, day_index, slug),
        "prices": [None, {"price": {price_type: price}, "are_price": are_price}],
        "land_square": choice(land_square),
        "document": [6],
        **fields,
    }


def reply(reply_id, day_index, slug, text, kind="apartments", hours=1.5) -> dict:
    return {
        "reply_id": reply_id,
        "kind": kind,
        "slug": slug,
        "snapshot_date": day(day_index),
        "replied_at": at(day_index, hours),
        "reply": text,
    }


def response(
    fetch_id, day_index, body, kind="apartments", page_id=1, status=200, hours=1
) -> dict:
    return {
        "fetch_id": fetch_id,
        "kind": kind,
        "page_id": page_id,
        "fetched_at": at(day_index, hours),
        "http_status": status,
        "body": body,
    }


def version(slug, price, start, end=None, change=0.0, current=...) -> dict:
    """Build a row compatible with all three price history tables."""
    return {
        "slug": slug,
        **dict.fromkeys(("sqm_price", "are_price"), price),
        **dict.fromkeys(("sqm_price_change", "are_price_change"), change),
        "effective_from": start,
        "effective_to": end,
        "is_current": end is None if current is ... else current,
    }


def add_rows(data_dir: Path | str, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{uuid.uuid4()}.parquet",
        )
    return str(data_dir)


def _build_base_listing(row_id: int, day_index: int, slug: str | None) -> dict:
    return {
        "row_id": row_id,
        "snapshot_date": day(day_index),
        "landed_at": at(day_index, 1.1),
        "slug": slug,
        "district": "North",
        "micro_district": "Hill",
        "description": "For sale.",
    }
