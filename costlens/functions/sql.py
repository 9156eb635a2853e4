"""Helpers for building SQL from externally supplied identifiers, literals and conditions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote each part of a dot-separated catalog name."""
    return ".".join(f"`{part}`" for part in name.replace("`", "``").split("."))


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_of(conditions: Iterable[Column]) -> Column:
    """OR ``conditions`` as a balanced tree, since a long chain overflows the planner's stack."""
    conditions = list(conditions) or [F.lit(False)]
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]
