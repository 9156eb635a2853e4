"""An inverted trigram index, with Boolean index queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Postings are bitmaps over
shards of 64 document ids, so no posting list grows with the corpus, and a query is evaluated for
64 documents at a time. The index ignores case and non-ASCII characters. It can return false
positives, but never false negatives.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.expressions import inclusive_range

_MAX_EXACT_STRINGS = 16
_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR query over ``parts``, each a trigram or a nested query."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )

    def evaluate(self, postings: Mapping[str, Column]) -> Column:
        """Combine per-trigram bitmaps into a bitmap of the documents that satisfy the query."""
        bitmaps = (
            postings[p] if isinstance(p, str) else p.evaluate(postings)
            for p in self.parts
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def _all_of(parts: Iterable[TrigramQuery | str | None]) -> TrigramQuery | None:
    required = tuple(dict.fromkeys(filter(None, parts)))
    return TrigramQuery(True, required) if required else None


def _any_of(parts: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    alternatives = tuple(dict.fromkeys(parts))
    return TrigramQuery(False, alternatives) if all(alternatives) else None


def _contains_any(strings: set[str]) -> TrigramQuery | None:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


def _analyse_node(opcode, value) -> tuple[set[str] | None, TrigramQuery | None]:
    """Return a regex node's exact match set (if small) and a query every match must satisfy."""
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}, None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, None
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode in (syntax.BRANCH, syntax.IN):
        branches = (
            value[1] if opcode is syntax.BRANCH else [[member] for member in value]
        )
        exact, queries = zip(*map(_analyse_sequence, branches))
        return reduce(operator.or_, exact) if all(exact) else None, _any_of(queries)
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyse_node(syntax.BRANCH, (None, [body, []]))
        exact, query = _analyse_sequence(list(body) * min(min_repeats, 3))
        return exact if min_repeats == max_repeats <= 3 else None, query
    return None, None


def _analyse_sequence(nodes) -> tuple[set[str] | None, TrigramQuery | None]:
    """Return the exact match set (if small) and trigram query for a sequence of regex nodes."""
    prefixes, required = {""}, []
    for node in nodes:
        exact, query = _analyse_node(*node)
        if exact and len(prefixes) * len(exact) <= _MAX_EXACT_STRINGS:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in exact}
        else:
            required += [_contains_any(prefixes), query]
            prefixes = exact or {""}
    return None if required else prefixes, _all_of([*required, _contains_any(prefixes)])


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query that every match of ``pattern`` satisfies, or None if no trigram is required.

    The pattern must use only regex syntax supported by both Python and Java.
    """
    return _analyse_sequence(syntax.parse(pattern))[1]


def _slot() -> Column:
    return F.zeroifnull(F.col("doc_id").cast("long"))


def document_shard() -> Column:
    """Return the shard that holds a document's postings. A null id is treated as id 0."""
    return F.shiftright(_slot(), 6).alias("shard")


def document_bit() -> Column:
    """Return the bitmask that identifies a document within its shard."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(_slot(), 64).cast("int")
    )


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build an index with one ``postings`` bitmap per ``trigram`` and ``shard``.

    Materialise the index to search a corpus repeatedly. If it is searched without being
    materialised, Spark builds only the postings that the search needs.
    """

    def split_into_chunks(df: DataFrame, step: int) -> DataFrame:
        starts = F.explode_outer(inclusive_range(1, F.length("bytes") - 2, step))
        chunk = F.substring("bytes", F.col("start"), step + 2).alias("bytes")
        return df.withColumn("start", starts).select("shard", "bit", chunk)

    normalised = F.lower(F.regexp_replace("text", r"[^\x00-\x7f]+", "?")).cast("binary")
    df = documents.select(
        document_shard(), document_bit().alias("bit"), normalised.alias("bytes")
    )
    return (
        split_into_chunks(split_into_chunks(df, _CHUNK_BYTES), 1)
        .groupBy(F.col("bytes").cast("string").alias("trigram"), "shard")
        .agg(F.bit_or("bit").alias("postings"))
    )


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each matching ``shard`` and its ``candidates``, a struct with one bitmap per query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    entries = F.map_from_entries(F.collect_list(F.struct("trigram", "postings")))
    shards = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("shard")
        .agg(entries.alias("found"))
    )
    postings = {trigram: F.zeroifnull(F.col("found")[trigram]) for trigram in trigrams}
    bitmaps = [query.evaluate(postings).alias(name) for name, query in queries.items()]
    result = shards.select(
        "shard", F.explode(F.array(F.struct(*bitmaps))).alias("candidates")
    )
    return result.filter(
        reduce(operator.or_, (F.col("candidates")[name] != 0 for name in queries))
    )
