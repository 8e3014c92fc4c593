"""Small, seeded tables dominated by edge cases, with one hot key (slug) in a third of all rows.

All listings, model replies and malformed response bodies are synthetic test data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from pathlib import Path
from random import Random

from marketlake.sources.tables import SCHEMAS
from tests.builders import (
    add_rows,
    apartment,
    at,
    choice,
    plot,
    reply,
    response,
    version,
)

DAYS = (0, 1, 2, 4, 5, 8, 9, 10)
HOT_SLUG = "hot-7"
SLUGS = (
    *(f"flat-{number}" for number in range(45)),
    "",
    " flat-1",
    "FLAT-1",
    "market",
    "я",
    "🏠",
)
MICRO_DISTRICTS = ("Hill",) * 6 + (
    "River",
    "River",
    "hill",
    "Hill ",
    "",
    "market",
    None,
)
COORDINATES = (
    *((74.6 + step / 900, 42.8 + step % 3 / 700) for step in range(12)),
    *((74.6, 42.8),) * 5,
    *(
        (179.9999, 10.0),
        (-179.9999, 10.0),
        (10.0, 89.9999),
        (-170.0, 89.9999),
        (-0.004, -0.01),
    ),
    *((0.0, 0.001), (0.0, 0.0), (None, 42.8), (42.8, 174.6)),
)
TEXTS = (
    *(
        None,
        "",
        " \xa0\n",
        "For sale.",
        "For sale.",
        "Sunny flat. " * 10,
        "Ж" * 3_050 + " 7 ha",
    ),
    *("По документам 1,5 ГА, по факту 170 соток", "600м2 or 6\xa0Ares"),
    "1.2.3 ha, 4 hares, 5 м2 га",
)
REPLIES = (
    '{{"{area}": 50, "actual_price_usd": 60000.5, "confidence": "high"}}',
    '```json\n{{"{area}": 72.5, "actual_price_usd": null, "confidence": "low"}}\n```',
    'Found: {{"actual_price_usd": 45000, "confidence": 0.9, "reason": "a {{b}}"}} Bye.',
    '{{"{area}": "50", "actual_price_usd": true, "confidence": ""}}',
    '{{"{area}": 0.5, "actual_price_usd": -1, "Confidence": "high"}}',
    '\xa0[{{"{area}": 50}}]',
    '{{"{area}": 50}} or {{"{area}": 60}}',
    '{{"{area}": 50, "confid',
    "{{'{area}': 50}}",
    "{{}}",
    "No idea.",
    "",
)


def write_empty_tables(data_dir: Path) -> str:
    return add_rows(data_dir, **{name: [] for name in SCHEMAS})


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    return add_rows(data_dir, **generate_edge_case_rows(seed))


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "apartment_listings": _generate_listings(
            rng, apartment, _generate_apartment_fields
        ),
        "plot_listings": _generate_listings(rng, plot, _generate_plot_fields),
        "model_replies": list(_generate_replies(rng)),
        "search_responses": list(_generate_responses(rng)),
        "stored_apartment_prices": _versions(rng),
        "stored_plot_prices": _versions(rng),
        "predicted_prices": _predictions(rng),
        "response_replies": list(_generate_replies(rng)),
    }


def _generate_shared_fields(rng: Random) -> dict:
    longitude, latitude = rng.choice(COORDINATES)
    return {
        "longitude": longitude,
        "latitude": latitude,
        "district": rng.choice(("North",) * 6 + ("north", None)),
        "micro_district": rng.choice(MICRO_DISTRICTS),
        "description": rng.choice(TEXTS),
    }


def _generate_apartment_fields(rng: Random) -> dict:
    area = rng.choice(
        (50, 50, 69.9, 70, 75.5, 76, 90, 120.9, 121, 141, 0.5, 0, -3, None)
    )
    unit_price = rng.choice((99, 100, 300, 2_500, 5_000, 5_001, 900_000, 0, -5, None))
    if rng.random() < 0.75:
        unit_price = int(rng.lognormvariate(6.9, 0.3))
    return {
        **_generate_shared_fields(rng),
        "square": area,
        "m2_price": unit_price,
        "price": rng.choice(
            ((unit_price or 1_000) * (area or 50),) * 9 + (None, 0, -1)
        ),
        "rooms": rng.choice((2, 2, 2, 2, 3, None)),
        "kitchen_square": rng.choice(
            (None, None, {}, choice(9), choice(8.5), choice(0))
        ),
        "ceiling_height": rng.choice((None, {}, choice(3), choice(2.7), choice(270))),
        "year": rng.choice((None, 0, 1965, 1999, 2020, 20_200)),
        **{
            name: rng.choice((None, 1, 2))
            for name in ("floor", "toilet", "serie", "condition")
        },
    }


def _generate_plot_fields(rng: Random) -> dict:
    area = rng.choice((10, 10, 10, 4.5, 250, 0.031, 0, None))
    unit_price = rng.choice((49, 50, 3_000, 80_000, 80_001, 100_000, 0, None))
    if rng.random() < 0.75:
        unit_price = int(rng.lognormvariate(8.6, 0.5))
    documents = (
        [6],
        [6],
        [6],
        [6, 1, 6],
        [7],
        [7],
        [7],
        [6, 7],
        [6, None],
        [1],
        [],
        None,
    )
    price = int((unit_price or 9) * (area or 9))
    return {
        **_generate_shared_fields(rng),
        "land_square": area,
        "are_price": unit_price,
        "price": rng.choice((price,) * 7 + (None, None, 0, 2**33)),
        "document": rng.choice(documents),
        "land_location": rng.choice((None, "town", "village")),
    }


def _generate_listings(
    rng: Random, build_row: Callable, generate_fields: Callable[[Random], dict]
) -> list[dict]:
    fields = {slug: generate_fields(rng) for slug in SLUGS}
    rows = []
    for day_offset in DAYS:
        active_slugs = [
            slug for slug in SLUGS if rng.random() < (0.4 if day_offset == 5 else 0.85)
        ]
        fields |= {
            slug: generate_fields(rng) for slug in active_slugs if rng.random() < 0.25
        }
        reposts = [HOT_SLUG] * 25 + [None, *rng.sample(SLUGS, 4)]
        listings = [(slug, fields[slug]) for slug in active_slugs] + [
            (s, generate_fields(rng)) for s in reposts
        ]
        for slug, values in listings:
            row = build_row(len(rows), day_offset, slug, **values)
            row["landed_at"] = at(day_offset, rng.choice((1.1,) * 9 + (2, 25.5, 80)))
            if rng.random() < 0.03:
                row["prices"] = rng.choice((None, [], [None], [None, None], [None, {}]))
            rows.append(row)
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _generate_replies(rng: Random) -> Iterator[dict]:
    area_fields = {"apartments": "actual_square_m2", "plots": "actual_square_are"}
    for reply_id in range(900):
        kind = rng.choice(list(area_fields))
        text = (
            rng.choice(REPLIES).format(area=area_fields[kind])
            if reply_id % 11
            else None
        )
        slug = rng.choice(SLUGS) if reply_id % 3 else HOT_SLUG
        yield reply(
            reply_id, rng.choice(DAYS), slug, text, kind, rng.choice((1.5, 26, 70))
        )


def _generate_raw_listing(rng: Random) -> dict:
    def maybe_corrupt(value):
        edge_cases = (None, "3", "", True, [1], {"a": [[2.5]]}, 3.0, 2**31, -7)
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    usd = {
        "price": maybe_corrupt(61_000),
        "m2_price": maybe_corrupt(1_200),
        "are_price": maybe_corrupt(6_100.5),
    }
    fields = {
        **_generate_shared_fields(rng),
        "slug": rng.choice(SLUGS[:12]),
        "prices": [maybe_corrupt({"price": 2**33}), maybe_corrupt(usd)][
            : rng.choice((0, 1, *(2,) * 12))
        ],
        "square": rng.choice((50, 50.9, 0)),
        "land_square": 10,
        "rooms": 2,
        "floor": 4,
        "document": [maybe_corrupt(6), maybe_corrupt(7), 6],
        "updated_at": 'the "2nd" of\tMarch \\ {x}',
        rng.choice(("Slug", "seller")): {"offers": 3},
    }
    return {
        name: maybe_corrupt(value)
        for name, value in fields.items()
        if rng.random() < 0.95
    }


def _generate_responses(rng: Random) -> Iterator[dict]:
    non_objects = (
        None,
        5,
        "advert",
        "",
        "12",
        '{"slug": "quoted"}',
        [{"slug": "nested"}],
        True,
    )
    for fetch_id in range(160):
        listings = [
            (
                _generate_raw_listing(rng)
                if rng.random() < 0.9
                else rng.choice(non_objects)
            )
            for _ in range(rng.randrange(7))
        ]
        payload = rng.choice((listings, {"count": len(listings), "list": listings}))
        body = json.dumps(
            payload, ensure_ascii=fetch_id % 2, indent=rng.choice((None, 1))
        )
        if rng.random() < 0.3:
            malformed = (
                body[:-1],
                body + "]",
                body + body,
                body + ",1",
                "",
                None,
                "<html>",
            )
            body = rng.choice(
                (*malformed, f"\n {body} ", '{"list": null}', '{"list": {}}', "7")
            )
        kind = rng.choice(("apartments", "plots"))
        day_offset = rng.choice(DAYS[:4])
        status = (
            503
            if (kind, day_offset) == ("plots", 1)
            else rng.choice((200,) * 9 + (None,))
        )
        page = rng.randrange(9)
        hours = rng.choice((0, 23.9))
        yield response(fetch_id, day_offset, body, kind, page, status, hours)


def _versions(rng: Random, last_day: int = -1) -> list[dict]:
    rows = []
    for i in range(330):
        start_day = rng.randrange(-60, last_day)
        effective_from = at(start_day, rng.choice((0, 1, 1, 12, 13)))
        effective_to = at(
            start_day + rng.choice((-1, 0, 1, 5, 10, 25)), rng.choice((0, 1, 1, 12))
        )
        row = version(
            slug=rng.choice(SLUGS) if i % 3 else HOT_SLUG,
            price=rng.choice(
                (1_000.0, 1_000.0, 900.5, 1_250.0, 2_000.0, None, None, 0.0, -4.0)
            ),
            start=effective_from,
            end=rng.choice((effective_to,) * 4 + (None,)),
            change=rng.choice((0.0, -2.5, 4.0, None)),
        )
        rows.append(row | {"is_current": row["is_current"] != (rng.random() < 0.1)})
    return rows + rng.sample(rows, 25)


def _predictions(rng: Random) -> list[dict]:
    invalid_overrides = (
        *({name: None} for name in ("slug", "effective_from", "is_current")),
        *({"sqm_price": price} for price in (math.nan, math.inf, -math.inf)),
    )
    rows = _versions(rng, last_day=DAYS[-1])
    return [
        row | rng.choice(invalid_overrides) if rng.random() < 0.12 else row
        for row in rows
    ]
