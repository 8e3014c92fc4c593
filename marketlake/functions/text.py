"""Column expressions for free text from sellers and from the language model."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *(*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680),
        *(*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# Unit names for hectares, ares and square metres, keyed by their conversion factor to ares.
AREA_UNITS = {
    100.0: ("га", "гектар", "гектара", "гектаров", "ha", "hectare", "hectares"),
    1.0: ("сотка", "сотки", "соток", "сотых", "are", "ares"),
    0.01: ("м²", "м2", "кв.м", "m²", "m2", "sq.m"),
}

# A number not preceded by a digit, point or comma. A lookbehind after the digit is much faster.
_NUMBER = "[0-9](?<![0-9.,].)[0-9]*+(?:[.,][0-9]++)?"


def area_mention_pattern(letter: str = r"\p{L}") -> str:
    """Build a regex whose two groups capture the number and the unit of an area.

    `letter` is the character class for all letters, whose syntax differs between Java and Python.
    """
    units = "|".join(re.escape(word) for words in AREA_UNITS.values() for word in words)
    return f"({_NUMBER})[ \xa0]*+((?iu:{units}))(?!{letter}|[0-9])"


def trim_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return F.coalesce(F.ltrim(text, F.lit(WHITE_SPACE)) != "", F.lit(False))


def extract_areas_in_ares(text: Column | str) -> Column:
    """Extract every area stated with a unit, converted to ares, in order of appearance."""

    def convert_to_ares(mention: Column) -> Column:
        number = F.translate(F.regexp_extract(mention, "[0-9.,]+", 0), ",", ".").cast(
            "double"
        )
        unit = F.upper(F.ltrim(mention, F.lit("0123456789., \xa0")))
        factors = [
            F.when(unit.isin([word.upper() for word in words]), factor)
            for factor, words in AREA_UNITS.items()
        ]
        return number * F.coalesce(*factors)

    return F.transform(
        F.regexp_extract_all(text, F.lit(area_mention_pattern()), 0), convert_to_ares
    )
