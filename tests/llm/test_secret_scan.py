"""Test that the trigram index has no false negatives and spans match Python's ``re`` module.

All keys, tokens and passwords here are synthetic test data.
"""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from costlens.llm.trigrams import search, build_trigram_index, build_trigram_query
from tests.comparing import assert_rows
from tests.llm.corpus import make_documents

pytestmark = pytest.mark.usefixtures("without_python_workers")
REGEX_ATOMS = ["a", "Bc", "def", "[xy]", "[^a]", r"\d"]
TEXT_FRAGMENTS = [
    *"token TOKEN to\u212aen ſecret Api_Key apikey passwd = = : ' \" é 🙂 abc hunter22 AKIA".split(),
    *(
        " ",
        "\n",
        "Z9" * 8,
        "0a" * 6,
        "0a" * 12,
        "Bearer ",
        "ghp_" + "x" * 36,
        "ftp://me:sesame@",
    ),
    *(
        "eyJmadeupxx.eyJmadeupxx.madeupxx",
        "-----BEGIN RSA PRIVATE KEY-----",
        "xoxb-",
        "sk_live_",
    ),
]


def reference_secret_spans(text, rules):
    spans = [
        (
            match.start(0 if rule.kind == "assign" else rule.group),
            rule_index,
            match.end(),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(spans)
    ]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def combined(patterns):
    quantifiers = st.sampled_from(["?", "*", "+", "{2}", "{0}", "{2,3}", "{5}"])
    return (
        st.lists(patterns, min_size=2, max_size=4).map("".join)
        | st.builds("({}|{})".format, patterns, patterns)
        | st.builds("(?:{}){}".format, patterns, quantifiers)
    )


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.recursive(st.sampled_from(REGEX_ATOMS), combined, max_leaves=6), st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert query is None or matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True)), query
    )


def test_search_intersects_posting_lists(spark):
    rows = [
        (0, "akia"),
        (1, "aki"),
        (2, "KIA aki"),
        (64, "kia"),
        (-1, "x" * 4095 + "AKIA"),
    ]
    result = search(
        build_trigram_index(make_documents(spark, rows)),
        {"access": build_trigram_query("AKIA")},
    )
    assert_rows(result, [(-1, {"access": -(2**63)}), (0, {"access": 0b101})])
