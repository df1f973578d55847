"""Business rules defining which deeds, years, property types and areas the statistics cover."""

import re
from dataclasses import dataclass

from arpent.errors import InputError

# Values of nature_mutation, exactly as they appear in the yearly files.
ORDINARY_SALE = "Vente"
OFF_PLAN_SALE = "Vente en l'état futur d'achèvement"
AUCTION = "Adjudication"
BUILDING_LAND_SALE = "Vente terrain à bâtir"

# Values of code_type_local and their slugs in report column names.
HOUSE, FLAT, OUTBUILDING, COMMERCIAL = 1, 2, 3, 4
TYPE_SLUGS = {
    HOUSE: "maison",
    FLAT: "appartement",
    OUTBUILDING: "dependance",
    COMMERCIAL: "local",
}
HOME_TYPES = (HOUSE, FLAT)
PREMISES_TYPES = (HOUSE, FLAT, COMMERCIAL)

# Values of echelle_geo, in report sort order.
DEPARTEMENT = "departement"
COMMUNE = "commune"
SECTION = "section"
NATION = "nation"
LEVELS = (DEPARTEMENT, COMMUNE, SECTION, NATION)

# Used as both the national area code and the all-time period label.
ALL = "all"


@dataclass(frozen=True)
class Rules:
    """Configuration of a report's scope and which transactions are eligible for pricing.

    Attributes:
        years: source years to report on.
        natures: deed types that count as sales, matched exactly.
        types: property type codes that get report columns.
        levels: geographic levels to report on.
        min_lines_per_type: a transaction is mixed, and has no price per square metre, when two
            or more property types each have at least this many lines. Set to 1 to price only
            single-type sales.
        slugs: (type code, slug) pairs overriding the default slugs in report column names.
            `type_dictionary` derives slugs from the labels in the data.
    """

    years: tuple[int, ...] = (2017, 2018, 2019, 2020, 2021, 2022)
    natures: tuple[str, ...] = (ORDINARY_SALE, OFF_PLAN_SALE, AUCTION)
    types: tuple[int, ...] = PREMISES_TYPES
    levels: tuple[str, ...] = LEVELS
    min_lines_per_type: int = 2
    slugs: tuple[tuple[int, str], ...] = ()

    def __post_init__(self) -> None:
        for name in ("years", "natures", "types", "levels"):
            values = getattr(self, name)
            if not values or len(set(values)) != len(values):
                raise InputError(
                    f"{name} must hold one or more distinct values, got {values}"
                )
        if unknown := set(self.levels) - set(LEVELS):
            raise InputError(f"unknown levels {sorted(unknown)}; choose from {LEVELS}")
        if self.min_lines_per_type < 1:
            raise InputError("min_lines_per_type must be at least 1")
        slugs = list(self.type_slugs.values())
        if len(set(slugs)) < len(slugs) or not all(
            re.fullmatch("[a-z0-9_-]+", s) for s in slugs
        ):
            raise InputError(
                f"types need distinct slugs of a-z, 0-9, - and _, got {slugs}"
            )

    @property
    def periods(self) -> list[str]:
        """All reported months, formatted as YYYY-MM."""
        return [
            f"{year}-{month:02d}"
            for year in sorted(self.years)
            for month in range(1, 13)
        ]

    @property
    def type_slugs(self) -> dict[int, str]:
        """Mapping of each reported type code to its column-name slug, sorted by slug."""
        known_slugs = TYPE_SLUGS | dict(self.slugs)
        slugs = {code: known_slugs.get(code, f"type_{code}") for code in self.types}
        return dict(sorted(slugs.items(), key=lambda item: item[1]))


DEFAULT_RULES = Rules()
