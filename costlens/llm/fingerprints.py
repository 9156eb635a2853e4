"""Fingerprints that tell which paragraphs two versions differ in, with built-in functions only.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest goes into one cell in each of three parts of the table. Subtracting
two tables cancels the shared paragraphs, however many there are. The others are peeled off from
cells that hold only one; if that gets stuck, both tables are built again at twice the size.

Everything happens within a row, and a table is built by one sort, so long texts stay cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.expressions import (
    inclusive_range,
    let,
    array_slice,
    record,
    unpack_row,
)

NUM_SUBTABLES = 3
NUM_CELLS = NUM_SUBTABLES * 16

_MAX_DOUBLINGS = 24
_CELL_STRIDE = 1 << 32


def _empty_digests() -> Column:
    return F.array().cast("array<long>")


def _checksum(digest: Column) -> Column:
    return F.hash(digest)


def _update_cell(
    cell: Column, count: Column, digests: Column, checks: Column
) -> Column:
    return record(
        count=cell["count"] + count,
        digests=cell["digests"].bitwiseXOR(digests),
        checks=cell["checks"].bitwiseXOR(checks),
    )


def _update_cells(cells: Column, digests: Column, inserted: Column) -> Column:
    """``cells`` with the first ``inserted`` of ``digests`` put in and the others taken out.

    An entry is a cell's number followed by a digest's. Sorted together with one marker for each
    cell, the entries of a cell lie between its marker and the next.
    """
    width = (F.size(cells) / NUM_SUBTABLES).cast("long")

    def entries_of(digest: Column, at: Column) -> Column:
        homes = (
            width * p + F.pmod(F.xxhash64(digest, F.lit(p)), width)
            for p in range(NUM_SUBTABLES)
        )
        return F.array(*(home * _CELL_STRIDE + at + 1 for home in homes))

    def apply(cell: Column, number: Column) -> Column:
        digest = F.element_at(digests, number)
        count = F.when(number <= inserted, 1).otherwise(-1)
        return _update_cell(cell, count, digest, _checksum(digest))

    def gather(numbers: Column, markers: Column) -> Column:
        def updated(cell: Column, at: Column) -> Column:
            own = array_slice(
                numbers, markers[at] + 2, markers[at + 1] - markers[at] - 1
            )
            is_touched = numbers[markers[at] + 1] > 0
            return F.when(is_touched, F.aggregate(own, cell, apply)).otherwise(cell)

        return F.transform(cells, updated)

    def by_cell(numbers: Column) -> Column:
        markers = F.filter(
            inclusive_range(0, F.size(numbers) - 1), lambda at: numbers[at] == 0
        )
        return let(markers, lambda found: gather(numbers, found))

    marks = F.sequence(
        F.lit(0).cast("long"), F.size(cells) * F.lit(_CELL_STRIDE), F.lit(_CELL_STRIDE)
    )
    entries = F.sort_array(F.concat(marks, F.flatten(F.transform(digests, entries_of))))
    return let(
        F.transform(entries, lambda entry: (entry % _CELL_STRIDE).cast("int")), by_cell
    )


def _build_table(digests: Column, size: Column) -> Column:
    empty = record(count=F.lit(0), digests=F.lit(0).cast("long"), checks=F.lit(0))
    return let(
        F.array_repeat(empty, size),
        lambda cells: _update_cells(cells, digests, F.size(digests)),
    )


def _subtract(left: Column, right: Column) -> Column:
    return F.zip_with(
        left,
        right,
        lambda a, b: _update_cell(a, -b["count"], b["digests"], b["checks"]),
    )


def _is_empty(cell: Column) -> Column:
    return (cell["digests"] == 0) & (cell["count"] == 0) & (cell["checks"] == 0)


def _peel(table: Column) -> Column:
    """The digests ``removed`` and ``added`` in a difference of tables, and whether that is all."""

    def alone(cells: Column, count: int) -> Column:
        pure = F.filter(
            cells,
            lambda c: (c["count"] == count) & (c["checks"] == _checksum(c["digests"])),
        )
        return F.array_distinct(pure["digests"])

    def peel_once(state: Column, _: Column) -> Column:
        cells = state["cells"]

        def without(found: Column) -> Column:
            added, removed = found[0], found[1]
            moving = F.size(added) + F.size(removed) > 0
            rest = let(
                F.flatten(found),
                lambda digests: _update_cells(cells, digests, F.size(added)),
            )
            return record(
                cells=F.when(moving, rest).otherwise(cells),
                removed=F.concat(state["removed"], removed),
                added=F.concat(state["added"], added),
                moving=moving,
            )

        peeled = let(F.array(alone(cells, -1), alone(cells, 1)), without)
        return F.when(state["moving"], peeled).otherwise(state)

    def outcome(state: Column) -> Column:
        return record(
            removed=F.sort_array(state["removed"]),
            added=F.sort_array(state["added"]),
            cells=F.size(table),
            complete=F.forall(state["cells"], _is_empty),
        )

    start = record(
        cells=table,
        removed=_empty_digests(),
        added=_empty_digests(),
        moving=F.lit(True),
    )
    # A round that finds anything empties a cell for good, so there are no more rounds than cells.
    return F.aggregate(table, start, peel_once, outcome)


def _changes(peeled: Column, old_paragraphs: Column) -> Column:
    removed = peeled["removed"]
    added = peeled["added"]
    share = F.try_divide(
        old_paragraphs - F.size(removed), old_paragraphs + F.size(added)
    )
    likeness = F.when(peeled["complete"], F.coalesce(share, F.lit(1.0)))
    return record(
        removed=removed, added=added, cells=peeled["cells"], likeness=likeness
    )


def paragraph_digest(paragraph: Column) -> Column:
    """The 64-bit digest by which a paragraph is known, without white space at its ends."""
    return F.xxhash64(F.btrim(paragraph, F.lit(" \t\r\n")))


def fingerprint(text: Column, separator: str = "\n") -> Column:
    """The table of ``cells`` of a text, and the ``digests`` from which a larger one can be built.

    Paragraphs end at the regular expression ``separator``. Blank ones are left out, and neither
    order nor repetition counts. A null text is empty.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), separator)
    digests = F.array_distinct(F.transform(paragraphs, paragraph_digest))
    filled = F.array_remove(digests, paragraph_digest(F.lit("")))
    return let(
        filled,
        lambda found: record(
            cells=_build_table(found, F.lit(NUM_CELLS)), digests=found
        ),
    )


def serialize_fingerprint(sketch: Column) -> Column:
    """The cells of a ``fingerprint`` in hexadecimal, joined by commas; empty ones are blank."""

    def spelled(cell: Column) -> Column:
        fields = (F.hex(cell[name]) for name in ("count", "digests"))
        checks = F.hex(cell["checks"].bitwiseAND(_CELL_STRIDE - 1))
        return F.when(_is_empty(cell), "").otherwise(F.concat_ws(":", *fields, checks))

    return F.lower(F.array_join(F.transform(sketch["cells"], spelled), ","))


def _deserialize_cells(spelling: Column) -> Column:
    """The reverse of ``as_text``."""

    def cell(fields: Column) -> Column:
        count, digests, checks = (
            F.conv(fields[at], 16, -10).cast("long") for at in range(3)
        )
        signed = F.shiftright(F.shiftleft(checks, 32), 32)
        return record(
            count=count.cast("int"), digests=digests, checks=signed.cast("int")
        )

    def parse(text: Column) -> Column:
        return let(F.split(F.when(text == "", "0:0:0").otherwise(text), ":"), cell)

    return F.transform(F.split(spelling, ","), parse)


def diff_serialized_fingerprints(old: Column, new: Column) -> Column:
    """The ``difference`` of two fingerprints that were kept ``as_text``, without their texts.

    Up to about 25 differing paragraphs are usually recovered, however long the texts are. If
    peeling gets stuck, the digests found so far are given and ``likeness`` is null; only those rows
    need their texts and ``compare_versions``. The result is null if a fingerprint is.
    """

    def compare(pair: Column) -> Column:
        entries = F.aggregate(
            pair[0]["count"], F.lit(0), lambda total, count: total + count
        )
        peeled = let(_subtract(pair[0], pair[1]), _peel)
        return let(peeled, lambda found: _changes(found, entries / NUM_SUBTABLES))

    both = F.transform(F.array(old, new), _deserialize_cells)
    return F.when(old.isNotNull() & new.isNotNull(), let(both, compare))


def diff_fingerprints(old: Column, new: Column) -> Column:
    """What changed between two values of ``fingerprint``.

    The struct has the sorted digests of the paragraphs ``removed`` and ``added``, the number of
    ``cells`` that it took to recover them, and the ``likeness``: shared paragraphs over all
    paragraphs, and 1 for two texts without any. It is an error if 400 million cells do not suffice.
    """

    def compare(pair: Column) -> Column:
        before, after = (F.size(pair[side]["digests"]) for side in range(2))

        def attempt(state: Column, _: Column) -> Column:
            size = state["cells"] * 2

            def at_size(side: Column) -> Column:
                return F.when(size == NUM_CELLS, side["cells"]).otherwise(
                    _build_table(side["digests"], size)
                )

            table = let(
                F.transform(pair, at_size), lambda both: _subtract(both[0], both[1])
            )
            return (
                F.when(state["complete"], state)
                .when(F.abs(before - after) > size, state.withField("cells", size))
                .otherwise(let(table, _peel))
            )

        def finish(peeled: Column) -> Column:
            stuck = F.raise_error(
                "no table was large enough to peel the differing paragraphs"
            )
            return F.when(peeled["complete"], _changes(peeled, before)).otherwise(stuck)

        none = _empty_digests()
        start = record(
            removed=none, added=none, cells=F.lit(NUM_CELLS // 2), complete=F.lit(False)
        )
        attempts = F.array_repeat(F.lit(0), _MAX_DOUBLINGS)
        return F.aggregate(attempts, start, attempt, finish)

    return let(F.array(old, new), compare)


def compare_versions(
    documents: DataFrame, *versions: str, separator: str = "\n"
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the texts in the columns ``versions``.

    Adds ``fingerprint`` as text and, for each version, ``<version>_fingerprint`` and the
    ``difference`` as ``<version>_changes``. Columns of these names are replaced and all others
    stay. Null texts are empty, and texts may have any length. Each row is handled on its own,
    whatever its id. An empty table gives no rows.
    """
    names = ["text", *versions]
    texts = F.array(*(F.col(name).cast("string") for name in names))
    rows = documents.select(
        F.struct("*").alias("row"),
        F.explode(
            F.array(F.transform(texts, lambda text: fingerprint(text, separator)))
        ),
    )
    own, *others = (F.col("col")[at] for at in range(len(names)))
    columns = {"fingerprint": serialize_fingerprint(own)}
    for name, other in zip(versions, others):
        columns[f"{name}_fingerprint"] = serialize_fingerprint(other)
        columns[f"{name}_changes"] = diff_fingerprints(own, other)
    return unpack_row(rows, **columns)
