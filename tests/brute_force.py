"""Slow and obvious versions, in plain Python, of what the jobs compute."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import UTC, date, datetime, time

import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def value(choice: dict | None) -> float | None:
    return next(
        (float(branch) for branch in (choice or {}).values() if branch is not None),
        None,
    )


def get_usd_entry(row: dict) -> dict:
    prices = row.get("prices")
    entry = prices[1] if isinstance(prices, list) and len(prices) > 1 else None
    return entry if isinstance(entry, dict) else {}


def get_latest_daily_rows(rows: list[dict]) -> list[dict]:
    ordered = sorted(
        (row for row in rows if row["slug"] is not None), key=lambda r: r["row_id"]
    )
    return list({(row["snapshot_date"], row["slug"]): row for row in ordered}.values())


def get_latest_rows(rows: list[dict]) -> list[dict]:
    ordered = sorted(get_latest_daily_rows(rows), key=lambda row: row["snapshot_date"])
    return list({row["slug"]: row for row in ordered}.values())


def is_plausible_unit_price(unit_price: float | None) -> bool:
    return unit_price is not None and 300 < unit_price < 2_500


def has_valid_coordinates(row: dict) -> bool:
    pin = row["longitude"], row["latitude"]
    return (
        None not in pin and abs(pin[0]) <= 180 and abs(pin[1]) <= 90 and pin != (0, 0)
    )


def apply_history_runs(
    stored: list[tuple],
    runs: dict[date, dict],
    tombstones: bool = True,
    tolerance: float = 0.0,
) -> list[tuple]:
    """Apply runs of `{key: price}` in turn to rows of (key, price, change, from, to, current)."""

    def is_same(old, new) -> bool:
        return (
            old == new
            or None not in (old, new)
            and math.isclose(old, new, rel_tol=tolerance)
        )

    rows = list(stored)
    for day, listed in sorted(runs.items()):
        now = datetime.combine(day, time(1), UTC)
        current = [row for row in rows if row[5]]
        rows = [row for row in rows if not row[5]]
        for key, old, change, start, end, _ in current:
            new = listed.get(key)
            if key in listed and is_same(old, new):
                rows.append((key, old, change, start, end, True))
                continue
            rows.append((key, old, change, start, now, False))
            if key in listed or (tombstones and old is not None):
                moved = (new - old) / old * 100 if old and new is not None else 0.0
                rows.append((key, new, moved, now, None, True))
        fresh = listed.keys() - {row[0] for row in current}
        rows += [(key, listed[key], 0.0, now, None, True) for key in fresh]
    return rows


INVALID_JSON = object()


def parse_strict_json(text: str | None):
    def reject(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject)
    except (TypeError, ValueError):
        return INVALID_JSON


def load_responses(data_dir: str) -> list[dict]:
    """The responses in order, each with its `day`, its `elements` (None if bad) and `wins`."""
    rows = sorted(table(data_dir, "search_responses"), key=lambda row: row["fetch_id"])
    winners = {}
    for row in rows:
        content = parse_strict_json(row["body"]) if row["http_status"] == 200 else None
        elements = content.get("list") if isinstance(content, dict) else content
        row.update(day=row["fetched_at"].date(), elements=None, wins=False)
        if isinstance(elements, list):
            row["elements"] = elements
            winners[row["kind"], row["day"], row["page_id"]] = row
    for row in winners.values():
        row["wins"] = True
    return rows


def iter_listings(fetch: dict) -> Iterator[tuple[int, dict]]:
    placed = enumerate(fetch["elements"] or ())
    return (
        (position, element) for position, element in placed if isinstance(element, dict)
    )


def number(member) -> float | None:
    return float(member) if type(member) in (int, float) else None


def integer(member) -> int | None:
    return member if type(member) is int and -(2**31) <= member < 2**31 else None


def string(member) -> str | None:
    return member if isinstance(member, str) else None
