"""Normalize labels and street names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks containing accented Latin, Greek and Cyrillic letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0500), range(0x1E00, 0x2000), range(0x2100, 0x2150))


@cache
def _build_accent_map() -> dict[str, str]:
    chars = (chr(code_point) for block in _ACCENTED_BLOCKS for code_point in block)
    decomposed = {char: unicodedata.normalize("NFD", char) for char in chars}
    return {
        char: parts[0]
        for char, parts in decomposed.items()
        if char.isalpha() and len(parts) > 1
    }


def strip_accents(text: Column) -> Column:
    """Remove accents, handling both precomposed characters and combining marks."""
    accent_map = _build_accent_map()
    translated = F.translate(text, "".join(accent_map), "".join(accent_map.values()))
    return F.regexp_replace(translated, r"\p{M}+", "")


def type_slug(label: Column) -> Column:
    """Slugify a type label's first word for column names: Dépendance becomes dependance."""
    word = strip_accents(F.lower(F.substring_index(label, " ", 1)))
    return F.replace(F.replace(word, F.lit("œ"), F.lit("oe")), F.lit("æ"), F.lit("ae"))


def street_name(address: Column) -> Column:
    """Normalize the text before any comma: strip accents, uppercase and collapse whitespace."""
    uppercased = F.upper(strip_accents(F.substring_index(address, ",", 1)))
    return F.trim(F.regexp_replace(uppercased, r"\p{IsWhite_Space}+", " "))
