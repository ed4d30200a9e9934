"""Expressions that turn ordered rules and lookup tables into labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first rule whose condition is true; a null condition doesn't match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items()), F.lit(default)
    )


def lookup(
    column: str, mapping: Mapping[str, int], default: int | None = None
) -> Column:
    """Look up the column's value in ``mapping``, falling back to ``default``."""
    matches = (F.when(F.col(column) == key, value) for key, value in mapping.items())
    return F.coalesce(*matches, F.lit(default))
