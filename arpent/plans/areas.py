"""Helpers for exploding rows by geographic level, so they count towards each containing area."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.rules import ALL, COMMUNE, DEPARTEMENT, NATION
from arpent.schema import AREA_KEY

# The levels with enough sales for a distribution or a smoothed series.
COARSE_LEVELS = (COMMUNE, DEPARTEMENT, NATION)


def code_columns(levels: Sequence[str]) -> list[str]:
    """Return the area code column names for the given levels."""
    return [f"code_{level}" for level in levels if level != NATION]


def explode_by_area(df: DataFrame, codes: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per level with a non-null code, adding echelle_geo and code_geo.

    A single aggregation over the result then covers all levels. Each level uses only its own code,
    because a row's codes may be missing or inconsistent with each other.
    """
    stack_args = [arg for level, code in codes.items() for arg in (F.lit(level), code)]
    exploded = df.select("*", F.stack(F.lit(len(codes)), *stack_args).alias(*AREA_KEY))
    return exploded.filter(F.col("code_geo").isNotNull())


def explode_by_level(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Apply `explode_by_area` to the standard levels; the national level includes every row."""
    codes = {
        level: F.lit(ALL) if level == NATION else F.col(f"code_{level}")
        for level in levels
    }
    return explode_by_area(df, codes)


def is_nation() -> Column:
    """Return a condition that matches national-level rows."""
    return F.col("echelle_geo") == NATION
