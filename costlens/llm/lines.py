"""Removing repeated runs of lines by winnowing, with built-in functions only.

A window is a run of ``min_lines`` lines, or a shorter one that has ``min_words`` words. Winnowing
(Schleimer, Wilkerson and Aiken, 2003) keeps the smallest line hash of every window, so two equal
runs that hold a window are sure to share a fingerprint. Positions that share one are extended both
ways and compared with the earliest position that extends alike. They are never paired with each
other, so a line that most documents hold costs no more than others.

A line of fewer words is a window by itself if ``min_documents`` documents of the corpus hold it.
Such lines are marked first, and then selected, joined and extended like any other window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.expressions import (
    inclusive_range,
    let,
    array_slice,
    record,
    unpack_row,
)
from costlens.operators.joins import lookup, union_by_name
from costlens.session import stored

MIN_LINES = 3
MIN_WORDS = 5
MIN_DOCUMENTS = 10

_TEXT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class _Windows:
    """The shortest runs of lines that count as a repeat."""

    min_lines: int
    min_words: int
    min_documents: int

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words, self.min_documents) < 1:
            raise ValueError(
                "min_lines, min_words and min_documents must be at least 1"
            )

    @property
    def longest(self) -> int:
        """At least two lines, so that the blank lines within a run are inside some window."""
        return max(self.min_lines, 2)

    def starting_at(self, lines: Column, start: Column) -> Column:
        """The windows of ``lines`` that begin at position ``start``, each as its lines."""

        def is_window(run: Column) -> Column:
            words = F.aggregate(
                run["words"], F.lit(0), lambda total, more: total + more
            )
            is_common = (F.size(run) == 1) & F.get(run, 0)["is_common"]
            return (
                (F.size(run) >= self.min_lines) | (words >= self.min_words) | is_common
            )

        sizes = inclusive_range(
            1, F.least(F.size(lines) - start + 1, F.lit(self.longest))
        )
        return F.filter(
            F.transform(sizes, lambda size: array_slice(lines, start, size)), is_window
        )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_lines(text: Column) -> Column:
    """The ``number``, ``hash`` and count of ``words`` of each line that is not blank."""

    def describe(line: Column, number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r"))
        words = F.regexp_count(line, F.lit(r"\S+"))
        return record(number=number, hash=F.xxhash64(trimmed), words=words)

    return F.filter(
        F.transform(_split_lines(text), describe), lambda line: line["words"] > 0
    )


def _winnow(lines: Column, windows: _Windows) -> Column:
    """Each window minimum once, with the lines ``around`` it that a window can reach."""

    def smallest_from(start: Column) -> Column:
        def position(window: Column) -> Column:
            hashes = window["hash"]
            return start + F.array_position(hashes, F.array_min(hashes)).cast("int") - 1

        return F.transform(windows.starting_at(lines, start), position)

    def with_surroundings(at: Column) -> Column:
        first = F.greatest(at - windows.longest + 1, F.lit(1))
        last = F.least(at + windows.longest - 1, F.size(lines))
        around = array_slice(lines, first, last - first + 1)
        return record(fingerprint=F.element_at(lines, at)["hash"], around=around)

    selected = F.flatten(F.transform(inclusive_range(1, F.size(lines)), smallest_from))
    return F.transform(F.array_distinct(selected), with_surroundings)


def _shared_positions(hashed: DataFrame, windows: _Windows) -> DataFrame:
    """The selected positions whose fingerprint was also selected somewhere else."""
    selected = _winnow(F.col("lines"), windows)
    positions = stored(
        hashed.select("doc_id", "version", F.inline_outer(selected)).dropna()
    )
    common = (
        positions.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    return lookup(positions, common, ["fingerprint"], "inner")


def _expand_to_windows(positions: DataFrame, windows: _Windows) -> DataFrame:
    """Each position extended, to either side, into every ``window`` of which it is the minimum."""
    around = F.col("around")
    nearby = F.transform(
        inclusive_range(1, F.size(around)), lambda at: windows.starting_at(around, at)
    )
    return (
        positions.withColumn("window", F.explode_outer(F.flatten(nearby)))
        .filter(F.array_min("window.hash") == F.col("fingerprint"))
        .drop("around")
    )


def _flag_common_lines(lines: Column, common: Column) -> Column:
    """The ``lines`` with ``is_common`` set at the indexes in ``common``, by one sort."""

    def marks(indexes: Column, is_common: bool) -> Column:
        return F.transform(
            indexes, lambda at: record(at=at, is_common=F.lit(is_common))
        )

    others = F.array_except(inclusive_range(0, F.size(lines) - 1), common)
    in_order = F.sort_array(F.concat(marks(common, True), marks(others, False)))[
        "is_common"
    ]
    return F.zip_with(
        lines, in_order, lambda line, mark: line.withField("is_common", mark)
    )


def _with_common_flags(hashed: DataFrame, windows: _Windows) -> DataFrame:
    """Tell in each of the ``lines`` whether it has few words and many documents hold it."""
    short = (
        hashed.select(*_TEXT_KEY, F.posexplode("lines").alias("at", "line"))
        .filter(F.col("line.words") < windows.min_words)
        .select(*_TEXT_KEY, "at", "line.hash")
    )
    holders = short.groupBy("hash").agg(F.count_distinct(*_TEXT_KEY).alias("count"))
    common = holders.filter(F.col("count") >= windows.min_documents).drop("count")
    by_text = lookup(short, common, ["hash"], "inner").groupBy(*_TEXT_KEY)
    texts = lookup(hashed, by_text.agg(F.collect_set("at").alias("common")), _TEXT_KEY)
    lines = _flag_common_lines(F.col("lines"), F.coalesce("common", F.array()))
    return texts.select(*_TEXT_KEY, lines.alias("lines"))


def _find_repeated_lines(keyed: DataFrame, windows: _Windows) -> DataFrame:
    """Per text, the sorted numbers of the lines in windows that have an earlier equal."""
    lines = _hash_lines(F.col("text")).alias("lines")
    hashed = _with_common_flags(
        stored(keyed.dropna().select(*_TEXT_KEY, lines)), windows
    )
    hashes = F.col("window.hash")
    numbers = F.col("window.number")
    extended = _expand_to_windows(_shared_positions(hashed, windows), windows).select(
        "fingerprint",
        F.xxhash64(hashes).alias("extension"),
        F.struct("doc_id", "version", F.array_min(numbers).alias("line")).alias(
            "place"
        ),
        F.array_max(numbers).alias("last_line"),
    )
    earliest = extended.groupBy("fingerprint", "extension").agg(
        F.min("place").alias("earliest")
    )
    return (
        lookup(extended, earliest, ["fingerprint", "extension"], "inner")
        .filter(F.col("place") > F.col("earliest"))
        .select(
            "place.*", F.explode(F.sequence("place.line", "last_line")).alias("number")
        )
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def kept(lines: Column) -> Column:
        numbers = F.array_except(inclusive_range(0, F.size(lines) - 1), removed)
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    return F.when(F.size(removed) > 0, let(_split_lines(text), kept)).otherwise(text)


def _to_ranges(numbers: Column) -> Column:
    def ends(step: int) -> Column:
        return F.filter(
            numbers, lambda n, at: ~F.get(numbers, at + step).eqNullSafe(n + step)
        )

    return F.zip_with(
        ends(-1), ends(1), lambda first, last: record(start=first, end=last + 1)
    )


def _deduplicate_lines(documents: DataFrame, windows: _Windows) -> DataFrame:
    """Each input ``row``, the numbers of its ``removed`` lines, and the ``text`` that is left."""
    text = F.col("text").cast("string")
    key = [F.col("doc_id").cast("long"), F.xxhash64(text).alias("version")]
    repeated = _find_repeated_lines(documents.select(*key, text), windows)
    rows = documents.select(*key, F.struct("*").alias("row"))
    rows = lookup(rows, repeated, ["doc_id", "version"])
    removed = F.coalesce("removed", F.array())
    left = _remove_lines(F.col("row.text").cast("string"), removed)
    return rows.select("row", removed.alias("removed"), left.alias("text"))


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Delete every long run of whole lines, and every common line, that also occurs earlier.

    A run is long from ``min_lines`` lines or from ``min_words`` words, so a copied sentence goes
    even if it is a single line. A line is common if at least ``min_documents`` of all documents
    hold it, so a footer goes however short it is, while a word or two that a few share stay.

    Places are ordered by ``doc_id`` and then by line, so a repeat within a document goes too. Lines
    are compared by 64-bit hashes, without spaces, tabs and carriage returns at their ends. Blank
    lines neither count nor interrupt a run, and go with the run that they are inside.

    Every row is returned with all its columns and the remaining ``text``, which may be empty.
    ``n_removed`` counts the deleted lines and ``removed_runs`` gives their numbers, from 0 and
    with exclusive ends; input columns of these two names are replaced. A row with a null id or text
    stays as it is. Rows with the same id and text are one document and get the same result.
    Texts may have any length, and an empty table gives no rows.

    Raises:
        ValueError: if ``min_lines``, ``min_words`` or ``min_documents`` is below 1.
    """
    removed = F.col("removed")
    return unpack_row(
        _deduplicate_lines(documents, _Windows(min_lines, min_words, min_documents)),
        text=F.col("text"),
        n_removed=F.size(removed).cast("long"),
        removed_runs=_to_ranges(removed),
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """As ``remove_repeated_lines``, with no added column and without the rows that it empties.

    A column ``n_chars`` is brought up to date where a text has changed.
    """
    changed = F.size("removed") > 0
    text = F.col("text")
    changes = {"text": text}
    if kind := dict(documents.dtypes).get("n_chars"):
        length = F.length(text).cast(kind)
        changes["n_chars"] = F.when(changed, length).otherwise(F.col("row.n_chars"))
    rows = _deduplicate_lines(documents, _Windows(min_lines, min_words, min_documents))
    return unpack_row(rows.filter(~changed | text.rlike(r"\S")), **changes)
