"""Check column expressions against pure Python reference implementations."""

import json
import random
import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costlens.functions.history import size_name, size_step
from costlens.functions.numbers import (
    array_median,
    clip_lower,
    divide_or_zero,
    deterministic_uniform,
)
from costlens.functions.text import (
    read_tables,
    statement_pattern,
    tagged_team,
    written_table,
)
from costlens.functions.times import hour_number, on_days, utc_date, utc_month
from costlens.operators.bounded import small_table
from costlens.sources.schemas import DOUBLE, STRING, TIMESTAMP, build_schema
from tests.building import to_instant, day

# Statements and tags in this module are synthetic, and many are intentionally malformed.
SQL_FRAGMENTS = [
    "'",
    "''",
    "--",
    "/*",
    "*/",
    "/",
    "-",
    ";",
    "?",
    ",",
    "1",
    ".",
    "_",
    "Ab",
    "É",
    "$1",
]
SQL_FRAGMENTS += [" ", " ", "\n", "\r", "\t", "\v", "\u00a0", "\u2028", "\\"]


def evaluate(spark, expression, values, data_type=STRING):
    df = small_table(
        spark, [(value,) for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def pattern_by_scanning(text):
    normalized = ""
    while text:
        if text.startswith("'"):
            normalized += "?"
            while text.startswith("'"):
                text = text[1:].partition("'")[2]
        elif text.startswith(("--", "/*")):
            normalized += " "
            text = text[2:].partition("\n" if text[0] == "-" else "*/")[2]
        else:
            normalized += text[0].lower() if text[0].isascii() else text[0]
            text = text[1:]
    masked = re.sub(
        r"[a-z0-9_.]+",
        lambda match: "?" if match[0][0].isdigit() else match[0],
        normalized,
    )
    return re.sub(r"\?( *, *\?)+", "?", b" ".join(masked.encode().split()).decode())


def team_by_parsing(tag):
    try:
        team = json.loads(tag)["team"]
    except (ValueError, TypeError, KeyError):
        return None
    return team.strip(" ").lower() or None if isinstance(team, str) else None


def test_statement_pattern_matches_reference_on_fuzzed_sql(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(SQL_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(4000)
    ]
    assert evaluate(spark, statement_pattern, texts) == list(
        map(pattern_by_scanning, texts)
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=20, max_size=40))
def test_statement_pattern_masks_any_string_literal(spark, literals):
    texts = [
        "SELECT '{}' FROM t".format(literal.replace("'", "''")) for literal in literals
    ]
    assert set(evaluate(spark, statement_pattern, texts)) == {"select ? from t"}


def test_statement_pattern_does_not_truncate_long_statements(spark):
    texts = [
        "in (" + "1, " * 50_000 + "2) END",
        "'" + "a''" * 50_000 + "' END",
        "/*" + "* " * 50_000 + "*/END",
        None,
    ]
    assert evaluate(spark, statement_pattern, texts) == [
        "in (?) end",
        "? end",
        "end",
        None,
    ]


def test_tagged_team_matches_json_parser(spark):
    tags = [
        '{"team": "Risk"}',
        ' {"job": {"team": "inner"}, "team": " \\u00c9QUIPE "}\n',
        '{"te\\u0061m": "escaped name"}',
        '{"team": "\\ttab stays"}',
        '{"team": "7"}',
        '{"job": {"team": "inner"}}',
        '{"Team": "other name"}',
        '{"team": 7}',
        '{"team": true}',
        '{"team": null}',
        '{"team": ["a"]}',
        '{"team": {"a": "b"}}',
        '{"team": "  "}',
        '{"team": "cut off"',
        '{"team": "cut off", "job": {"a": 1}',
        '{"team": "trailing"} text',
        '{"team": "one"},{"team": "two"}',
        '{"team": "forged"},{"seal":1}]',
        '{"team": "has a seal", "seal": [1]}',
        '{"team": "comma",}',
        '{"team": "zero", "n": 01}',
        '{"team": "escape", "n": "\\x"}',
        '[{"team": "in a list"}]',
        "{'team': 'single quotes'}",
        "team",
        "",
        None,
    ]
    assert evaluate(spark, tagged_team, tags) == list(map(team_by_parsing, tags))


def test_extracts_only_standalone_three_part_table_names(spark):
    patterns = [
        "insert into a.b.c select * from d.e.f join g.h.i on x join d.e.f",
        "create table a.b(x) into table a.b.c as select from (d.e.f) join d.e.f.g using h.i.j",
        "pinto a.b.c from d.e.f, x",
    ]
    assert evaluate(spark, written_table, patterns) == ["a.b.c", "a.b.c", None]
    assert evaluate(spark, read_tables, patterns) == [["d.e.f", "g.h.i"], ["h.i.j"], []]


def test_numeric_helpers_handle_zero_and_propagate_nulls(spark):
    values = [4.0, 0.0, None]
    assert evaluate(spark, lambda x: divide_or_zero(F.lit(2), x), values, DOUBLE) == [
        0.5,
        0,
        None,
    ]
    assert evaluate(spark, lambda x: divide_or_zero(x, F.lit(0)), values, DOUBLE) == [
        0,
        0,
        None,
    ]
    assert evaluate(spark, lambda x: clip_lower(x, 1.0), values, DOUBLE) == [4, 1, None]


def test_array_median(spark):
    arrays = [
        F.lit(values).cast("array<double>") for values in ([], [3], [9, 1], [5, 1, 2])
    ]
    assert tuple(spark.range(1).select(*map(array_median, arrays)).first()) == (
        None,
        3,
        5,
        2,
    )


def test_deterministic_uniform_is_evenly_distributed(spark):
    bucket_counts = (
        spark.range(20_000)
        .groupBy(F.floor(deterministic_uniform("id") * 10))
        .count()
        .collect()
    )
    assert sorted(bucket for bucket, _ in bucket_counts) == list(range(10))
    assert all(1800 < count < 2200 for _, count in bucket_counts)


def test_days_and_hours_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        to_instant("01-31 23:59:59.999999"),
        to_instant("02-01 00:00"),
        to_instant("12-31 23:00").replace(year=1969),
    ]
    pre_epoch_date = date(1969, 12, 31)
    assert evaluate(spark, utc_date, timestamps, TIMESTAMP) == [
        day("01-31"),
        day("02-01"),
        pre_epoch_date,
    ]
    assert evaluate(spark, utc_month, timestamps, TIMESTAMP)[:2] == [
        day("01-01"),
        day("02-01"),
    ]
    assert evaluate(spark, hour_number, timestamps, TIMESTAMP) == [474_095, 474_096, -1]


def test_on_days_matches_exact_day_boundaries(spark):
    timestamps = [
        to_instant(f"01-0{n} {time}")
        for n in range(1, 7)
        for time in ("00:00", "23:59:59.999999")
    ]
    for days in ([], [day("01-05"), day("01-02"), day("01-03")]):
        actual = evaluate(
            spark, lambda _, days=days: on_days("value", days), timestamps, TIMESTAMP
        )
        assert actual == [timestamp.date() in days for timestamp in timestamps]


def test_warehouse_size_lookup_is_case_insensitive(spark):
    sizes = ["X-Small", " 2x-large", "Huge", None]
    assert evaluate(spark, size_step, sizes) == [0, 5, None, None]
    normalized = evaluate(spark, lambda size: size_name(size_step(size)), sizes)
    assert normalized == ["X-Small", "2X-Large", None, None]
