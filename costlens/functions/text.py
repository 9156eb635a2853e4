"""Column expressions for SQL statements and query tags. Each one scans the full text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers make Java's regex engine iterate instead of recurse, at any input length.
_STRING_OR_COMMENT = r"(?s)(')(?:[^']++|'')*+'?|--[^\n]*+|/\*.*?(?:\*/|\z)"
_NUMBER = r"[0-9](?<![a-z0-9_.][0-9])[a-z0-9_.]*+"
_IRREGULAR_WHITESPACE = r"[\t-\r]\s*+| \s++"
_PLACEHOLDER_LIST = r"\?(?: ?, ?\?)++"
_TABLE_NAME = r"([a-z0-9_]++\.[a-z0-9_]++\.[a-z0-9_]++)(?![^ ])"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    # ``lower`` is much faster than ``translate`` and is equivalent on pure ASCII input.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of ``text``, for matching equal texts without shuffling them."""
    return F.unhex(F.sha2(text, 256))


def statement_pattern(text: Column | str) -> Column:
    """Normalise SQL: strip comments, mask literals, fold ASCII case, collapse lists and spaces."""
    # Match strings and comments in one pass, as each can contain the other's opening delimiter.
    # That pass consumes every quote, so quotes are safe markers: '' for strings, ' for comments.
    marked = F.regexp_replace(ascii_lower(text), _STRING_OR_COMMENT, "'$1;")
    stripped = F.replace(
        F.replace(marked, F.lit("'';"), F.lit("?")), F.lit("';"), F.lit(" ")
    )
    masked = F.regexp_replace(stripped, _NUMBER, "?")
    normalised = F.trim(F.regexp_replace(masked, _IRREGULAR_WHITESPACE, " "))
    return F.regexp_replace(normalised, _PLACEHOLDER_LIST, "?")


def written_table(pattern: Column | str) -> Column:
    """Extract the first three-part name after ``into`` or ``table`` in ``pattern``, or null."""
    table_name = F.regexp_extract(pattern, rf"(?<![^ ])(?:into|table) {_TABLE_NAME}", 1)
    return F.nullif(table_name, F.lit(""))


def read_tables(pattern: Column | str) -> Column:
    """Extract distinct three-part names after ``from``, ``join`` or ``using`` in ``pattern``."""
    table_regex = F.lit(rf"(?<![^ ])(?:from|join|using) {_TABLE_NAME}")
    return F.array_distinct(F.regexp_extract_all(pattern, table_regex, 1))


def tagged_team(tag: Column | str) -> Column:
    """Extract a JSON tag's top-level ``team`` string, trimmed and lowercased; otherwise null."""
    # The JSON parser ignores content after the first value. To detect it, wrap the tag in an array
    # with a trailing sentinel, and accept the tag only if the second element is that sentinel.
    sentinel = F.xxhash64(tag).cast("string")
    wrapped = F.concat(F.lit("["), tag, F.lit(',{"seal":'), sentinel, F.lit("}]"))
    candidate = F.when(F.contains(tag, F.lit("}")), wrapped)
    parsed = F.from_json(
        candidate, "array<struct<team: variant, seal: string>>", _STRICT_JSON
    )
    raw_team = F.get(parsed, 0)["team"]
    is_valid = F.get(parsed, 1)["seal"] == sentinel
    team = F.when(
        is_valid & (F.schema_of_variant(raw_team) == "STRING"), raw_team.cast("string")
    )
    return F.nullif(F.lower(F.trim(team)), F.lit(""))
