"""Persist the rules used to build a table, so that later runs cannot write with different ones."""

import json
from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import SparkSession

from arpent.errors import RulesMismatchError
from arpent.rules import Rules
from arpent.sources.storage import Location


class SavedRules:
    """The `_rules.json` metadata file under `path`. Rules listed in `free` may change between runs.

    Raises:
        RulesMismatchError: if the file exists and contains different rules.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules, free: Collection[str] = ()
    ):
        self._file = Location(spark, path) / "_rules.json"
        pinned_rules = {
            name: sorted(value) if isinstance(value, tuple) else value
            for name, value in asdict(rules).items()
            if name not in free
        }
        self._text = json.dumps(pinned_rules)
        if self._file.exists():
            saved = json.loads(self._file.first_line())
            current = json.loads(self._text)
            if mismatches := {
                key: value for key, value in saved.items() if value != current[key]
            }:
                raise RulesMismatchError(
                    f"{path} was made with other rules: {mismatches}"
                )

    def save(self) -> None:
        """Write the rules file if it does not already exist."""
        if not self._file.exists():
            self._file.write_text(self._text)
