"""Rule-based fallback that answers correction requests when no hosted text model is available."""

from __future__ import annotations

import json
import re

from marketlake.functions.text import AREA_UNITS, area_mention_pattern
from marketlake.kinds import APARTMENTS, PLOTS
from marketlake.plans.cleaning.replies import PRICE_FIELD, area_member
from marketlake.plans.enrichment.requests import TEXT_START
from marketlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

_AREA_PATTERN = re.compile(area_mention_pattern(letter=r"[^\W\d_]"))
# Whole dollars, with optional thousands separators. Amounts with decimals or a suffix ("$50k")
# are ignored.
_AMOUNT_PATTERN = r"(?>[0-9]{1,3}(?:[ \xa0,.][0-9]{3})+(?![0-9])|[0-9]+)"
_USD_PATTERN = re.compile(
    rf"(?<=\$){_AMOUNT_PATTERN}(?!\w|[.,][0-9])|(?<![0-9])(?<![0-9][ \xa0.,]){_AMOUNT_PATTERN}(?= ?\$(?![0-9]))"
)
_ARES_PER_WORD = {word: ares for ares, words in AREA_UNITS.items() for word in words}
_UNITS_PER_ARE = {area_member(APARTMENTS): 100, area_member(PLOTS): 1}


def offline_model(request: str) -> str:
    """Return a JSON reply with the smallest area and the last dollar amount in the description."""
    instructions, _, description = request.partition(TEXT_START)
    area_field = next(name for name in _UNITS_PER_ARE if name in instructions)
    ares = [
        float(number.replace(",", ".")) * _ARES_PER_WORD[unit.casefold()]
        for number, unit in _AREA_PATTERN.findall(description)
    ]
    prices = _USD_PATTERN.findall(description)
    return json.dumps(
        {
            area_field: (
                round(min(ares) * _UNITS_PER_ARE[area_field], 6) if ares else None
            ),
            PRICE_FIELD: int(re.sub("[^0-9]", "", prices[-1])) if prices else None,
            "confidence": "medium" if len(ares) == 1 else "low",
            "reason": f"Stated: {len(ares)} area(s), {len(prices)} price(s).",
        }
    )
