"""Spelling normalisation: link words at edit distance 1 and map them to their most frequent form.

A single edit removes at most one letter and adds at most one, so letter counts differ by an L1
distance of at most two. Words of each length are indexed in a k-d tree over those counts. Each word
runs one range query against the tree for its own length and one against the tree for words one
letter shorter. Candidates are then verified letter by letter.

The top levels of each tree are fitted on a sample and partition the words into cells. A word is
routed only to cells whose bounding boxes are in range, and each task builds the subtree for one
cell. Skewed cells, such as those with many anagrams, are split across several tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import bounded_slices, concat_ranges
from costlens.llm.expressions import unpack_row
from costlens.llm.letter_tree import LetterKDTree
from costlens.llm.texts import to_byte_buffer, sanitised_text
from costlens.operators.joins import broadcast_if_small, lookup
from costlens.session import scratch_table, stored

_LETTER = r"[A-Za-zÀ-ÿ]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_LOWER = str.maketrans(_CAPITALS, _CAPITALS.lower())
_TO_UPPER = str.maketrans(_CAPITALS.lower(), _CAPITALS)
# Limits on the sample used to fit the partition trees. They affect only how balanced the cells are.
_SAMPLE_WORDS, _SAMPLE_LENGTH = 100_000, 64
_SEARCH_BATCH_SIZE = 4096
_CANDIDATE_LETTERS = 1 << 22
_SEARCHES_PER_INDEXED_WORD = 8

_CELL_KEY = ["length", "cell"]
_CELL_ASSIGNMENT_SCHEMA = (
    "word string, n long, length int, cell int, is_search boolean, is_home boolean"
)
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` Latin letters.

    Only A-Z are lowercased. Null and empty texts yield no words, and rows are not deduplicated.
    """
    runs = F.regexp_extract_all(
        sanitised_text(), F.lit(f"{_LETTER}{{{min_length},}}"), 0
    )
    run = F.col("run")
    # F.translate is slow, so use it only for the few non-ASCII runs that contain A-Z.
    word = (
        F.when(F.length(run) == F.octet_length(run), F.lower(run))
        .when(run.rlike("[A-Z]"), F.translate(run, _CAPITALS, _CAPITALS.lower()))
        .otherwise(run)
    )
    return documents.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def vocabulary(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    word_counts = occurrences.groupBy("word").agg(
        F.count_if(F.length("word") >= min_length).alias("n")
    )
    return word_counts.filter(F.col("n") >= max(min_count, 1))


def _group_by_length(rows: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Group ``rows`` by word length, yielding each length, its rows and their code point matrix."""
    lengths = pc.utf8_length(rows["word"]).to_numpy()
    for length in np.unique(lengths).tolist():
        group = rows.filter(lengths == length)
        text = to_byte_buffer(group["word"].combine_chunks())[0].tobytes().decode()
        yield length, group, np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(
            -1, length
        )


def _build_partition_trees(
    words: DataFrame, vocab_size: int, cell_letters: int
) -> dict[int, LetterKDTree]:
    """Build one tree per sampled word length, targeting at most ``cell_letters`` letters per leaf."""
    stride = vocab_size // _SAMPLE_WORDS + 1
    is_sampled = (F.pmod(F.xxhash64("word"), stride) == 0) & (
        F.length("word") <= _SAMPLE_LENGTH
    )
    sample = words.filter(is_sampled).select("word").limit(2 * _SAMPLE_WORDS).toArrow()
    return {
        length: LetterKDTree.of(
            letters, max(1, cell_letters // (length * stride)), tight=False
        )
        for length, _, letters in _group_by_length(sample)
    }


def _assign_cells(
    words: pa.Table, partition_trees: Mapping[int, LetterKDTree]
) -> Iterator[pa.Table]:
    """Assign each word to the cell that indexes it and to every cell it must search."""

    def find_cells(
        letters: np.ndarray, length: int, *bounds: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if length in partition_trees:
            return partition_trees[length].leaves_near(letters, *bounds)
        return np.arange(len(letters)), np.zeros(len(letters), np.int64)

    def make_assignments(
        rows: pa.Table, length: int, cell_ids: np.ndarray, *flags: np.ndarray | bool
    ) -> pa.Table:
        values = np.int32(length), cell_ids.astype(np.int32), *flags
        extra_columns = [np.broadcast_to(value, len(rows)).copy() for value in values]
        return pa.table(
            [*rows.columns, *extra_columns],
            ["word", "n", *_CELL_KEY, "is_search", "is_home"],
        )

    for length, rows, letters in _group_by_length(words):
        word_idx, cell_ids = find_cells(letters, length, 0, 0)
        home_cells = cell_ids[np.argsort(word_idx)]
        yield make_assignments(rows, length, home_cells, False, True)

        # Substitution is symmetric, so skip cells with a lower id than the word's own.
        word_idx, cell_ids = find_cells(letters, length, 1, 1)
        word_idx, cell_ids = (
            word_idx[cell_ids >= home_cells[word_idx]],
            cell_ids[cell_ids >= home_cells[word_idx]],
        )
        yield make_assignments(
            rows.take(word_idx),
            length,
            cell_ids,
            True,
            cell_ids == home_cells[word_idx],
        )

        word_idx, cell_ids = find_cells(letters, length - 1, 1, 0)
        yield make_assignments(rows.take(word_idx), length - 1, cell_ids, True, False)


def _factorize_rows(*matrices: np.ndarray) -> list[np.ndarray]:
    """Encode the rows of both ``matrices`` as integers, giving equal rows the same code."""
    rows = np.pad(np.vstack(matrices), ((0, 0), (0, 1)))
    codes = np.unique(rows.view(f"V{rows.strides[0]}").ravel(), return_inverse=True)[1]
    return np.split(codes, [len(matrices[0])])


def _one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Check whether each row pair has edit distance 1, using common prefix and suffix lengths."""
    size = shorter.shape[1]
    prefix_matches = longer[:, :size] == shorter
    suffix_matches = (longer[:, -size:] == shorter)[:, ::-1]
    prefix_len, suffix_len = (
        np.logical_and.accumulate(mask, axis=1).sum(1)
        for mask in (prefix_matches, suffix_matches)
    )
    return (prefix_len + suffix_len >= longer.shape[1] - 1) & (
        prefix_len < longer.shape[1]
    )


def _find_one_edit_pairs(
    tree: LetterKDTree, leaves: np.ndarray, indexed: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices into ``queries`` and ``indexed`` for pairs at edit distance 1.

    ``leaves`` gives the leaf of each indexed word, and one leaf can hold many anagrams. A single
    edit leaves half of a word unchanged, so only candidates that share the query's prefix or suffix
    are compared letter by letter.
    """
    prefix_len = indexed.shape[1] // 2
    suffix_len = indexed.shape[1] - prefix_len
    prefix_codes = _factorize_rows(queries[:, :prefix_len], indexed[:, :prefix_len])
    suffix_codes = _factorize_rows(queries[:, -suffix_len:], indexed[:, -suffix_len:])
    affix_indexes = []
    for query_codes, indexed_codes in (prefix_codes, suffix_codes):
        order = np.lexsort((leaves, indexed_codes))
        affix_indexes.append(
            (query_codes, order, (indexed_codes << 32 | leaves)[order])
        )

    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        max_missing = int(queries.shape[1] == indexed.shape[1])
        word_idx, leaf_ids = tree.leaves_near(
            queries[start : start + _SEARCH_BATCH_SIZE], 1, max_missing
        )
        word_order = np.argsort(word_idx, kind="stable")
        word_idx = word_idx[word_order] + start
        leaf_ids = leaf_ids[word_order]
        for is_suffix, (query_codes, order, keys) in enumerate(affix_indexes):
            query_keys = query_codes[word_idx] << 32 | leaf_ids
            offsets = np.searchsorted(keys, query_keys)
            sizes = np.searchsorted(keys, query_keys, "right") - offsets
            for chunk in bounded_slices(sizes * queries.shape[1], _CANDIDATE_LETTERS):
                query_idx = word_idx[chunk].repeat(sizes[chunk])
                candidate_idx = order[concat_ranges(offsets[chunk], sizes[chunk])]
                is_match = _one_edit_apart(queries[query_idx], indexed[candidate_idx])
                if is_suffix:
                    is_match &= (
                        prefix_codes[0][query_idx] != prefix_codes[1][candidate_idx]
                    )
                yield query_idx[is_match], candidate_idx[is_match]


def _search_cell(visits: pa.Table) -> pa.Table:
    def make_pairs(words: pa.Table, matches: pa.Table) -> pa.Table:
        columns = words["word"], words["n"], matches["word"], matches["n"]
        return pa.table(list(columns), ["word", "n", "other", "other_n"])

    pairs = [make_pairs(visits[:0], visits[:0])]
    is_search = visits["is_search"]
    for _, indexed_rows, indexed in _group_by_length(
        visits.filter(pc.invert(is_search))
    ):
        tree = LetterKDTree.of(indexed)
        leaves = tree.leaves_of(indexed)
        for _, query_rows, queries in _group_by_length(visits.filter(is_search)):
            for query_idx, match_idx in _find_one_edit_pairs(
                tree, leaves, indexed, queries
            ):
                words, matches = query_rows.take(query_idx), indexed_rows.take(
                    match_idx
                )
                # Deduplicate pairs within a cell, which are found in both directions.
                is_duplicate = pc.and_(
                    words["is_home"], pc.greater(words["word"], matches["word"])
                )
                pairs.append(make_pairs(words, matches).filter(pc.invert(is_duplicate)))
    return pa.concat_tables(pairs)


def _merge_word_counts(words: DataFrame) -> tuple[DataFrame, int]:
    word = F.make_valid_utf8(F.col("word").cast("string")).alias("word")
    valid_words = words.filter((F.length("word") > 0) & (F.col("n") > 0))
    merged = valid_words.groupBy(word).agg(F.sum(F.col("n").cast("long")).alias("n"))
    merged, metrics = scratch_table(merged, count=F.count("*"))
    return merged, metrics["count"]


class SpellingIndex:
    """An index for finding vocabulary words at Levenshtein distance 1.

    An edit inserts, deletes or substitutes one code point; a transposition counts as two edits.
    Words may have any length and alphabet. Counts of duplicate words are summed. Null or empty
    words and rows without a positive count are dropped, and other columns are ignored. An empty
    vocabulary gives empty results.

    Args:
        words: DataFrame with each ``word`` and its occurrence count ``n``.
        cell_letters: Approximate maximum number of letters indexed per task. Does not affect results.
    """

    def __init__(self, words: DataFrame, cell_letters: int = 1 << 18) -> None:
        self.words, vocab_size = _merge_word_counts(words)
        self.cell_letters = cell_letters
        self._tops = _build_partition_trees(self.words, vocab_size, cell_letters)

    def near_pairs(self) -> DataFrame:
        """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``."""
        partition_trees = self._tops
        is_search = F.col("is_search")

        def route_to_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for assignments in _assign_cells(pa.table(batch), partition_trees):
                    yield from assignments.to_batches()

        def count_buckets(condition: Column, max_letters: int) -> Column:
            return F.ceil(
                F.count_if(condition)
                / F.greatest(F.lit(1), max_letters / (F.col("length") + 1))
            )

        def salt_or_replicate(bucket_count_col: str, should_salt: Column) -> Column:
            salt = F.array(F.pmod(F.hash("word"), F.col(bucket_count_col)))
            return F.explode(
                F.when(should_salt, salt).otherwise(
                    F.sequence(F.lit(0), F.col(bucket_count_col) - 1)
                )
            )

        assignments = stored(
            self.words.mapInArrow(route_to_cells, _CELL_ASSIGNMENT_SCHEMA)
        )
        cells = assignments.groupBy(*_CELL_KEY).agg(
            count_buckets(~is_search, 2 * self.cell_letters).alias("trees"),
            count_buckets(
                is_search, _SEARCHES_PER_INDEXED_WORD * self.cell_letters
            ).alias("batches"),
        )
        task_count = F.col("trees") * F.col("batches")
        cells, metrics = scratch_table(
            cells.filter(task_count > 0), tasks=F.sum(task_count)
        )
        task_key = [*_CELL_KEY, "tree", "batch"]
        return (
            lookup(assignments, cells, _CELL_KEY, "inner")
            .withColumn("tree", salt_or_replicate("trees", ~is_search))
            .withColumn("batch", salt_or_replicate("batches", is_search))
            .repartition(metrics["tasks"] or 1, *task_key)
            .groupBy(*task_key)
            .applyInArrow(_search_cell, _PAIR_SCHEMA)
        )

    def variants(self, min_ratio: int = 2) -> DataFrame:
        """Return each ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

        ``form`` is the word's most frequent neighbour at edit distance 1, with ties broken by code
        point order. It is null unless that neighbour occurs at least ``min_ratio`` times as often
        as the word. ``root`` is the last word in the chain of forms, ``n_near`` is the number of
        neighbours, and ``form_n`` is the form's occurrence count.
        """
        if min_ratio <= 1:
            raise ValueError(
                "min_ratio must be above 1, or forms could go round in a circle"
            )

        def make_edge(
            word_col: str, neighbour_col: str, neighbour_count_col: str
        ) -> Column:
            rank = F.struct(
                (-F.col(neighbour_count_col)).alias("rarity"),
                F.col(neighbour_col).alias("word"),
            )
            return F.struct(F.col(word_col).alias("word"), rank.alias("rank"))

        edges = F.array(
            make_edge("word", "other", "other_n"), make_edge("other", "word", "n")
        )
        neighbours = self.near_pairs().select(F.inline(edges)).groupBy("word")
        neighbours = neighbours.agg(
            F.count("*").alias("n_near"), F.min("rank").alias("best")
        )
        has_form = -F.col("best.rarity") >= min_ratio * F.col("n")
        form = F.when(has_form, F.col("best.word"))
        word_forms = self.words.join(neighbours, "word", "left").select(
            "word",
            form.alias("form"),
            F.coalesce(form, "word").alias("root"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(has_form, -F.col("best.rarity")).alias("form_n"),
        )
        return _resolve_roots(stored(word_forms))


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping until convergence; each iteration doubles the hops covered."""
    while True:
        next_roots = words.filter(F.col("form").isNotNull()).select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined, metrics = scratch_table(
            lookup(words, next_roots, ["root"]), moved=F.count("further")
        )
        words = joined.withColumn("root", F.coalesce("further", "root")).drop("further")
        if not metrics["moved"]:
            return words


def _replace_variants(text: str, roots: Mapping[str, str]) -> str:
    def replace_preserving_case(match: re.Match) -> str:
        word = match[0]
        root = roots.get(word.translate(_TO_LOWER))
        if root is None:
            return word
        n_upper = len(root) if word.isupper() else int(word[0].isupper())
        return root[:n_upper].translate(_TO_UPPER) + root[n_upper:]

    return re.sub(f"{_LETTER}+", replace_preserving_case, text)


def normalise_spelling(documents: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each ``word`` of ``variants`` with its root in ``documents``, keeping all columns.

    Filter ``variants`` first to control how aggressive the replacement is. Text is tokenized as in
    ``extract_words``. All-caps and initial capitals are preserved for A-Z only. Texts may have any
    length, and those without variants, including null or empty texts, are unchanged. Ids are not
    used, so duplicate rows get the same result. If a word has several roots, the first in sort
    order is used. Empty input returns no rows.
    """

    def rewrite_batch(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), replacements.to_pylist())
        return pa.array(
            [text and _replace_variants(text, dict(roots)) for text, roots in rows],
            pa.string(),
        )

    roots = (
        variants.filter("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    text_hash = F.xxhash64(sanitised_text())
    words = extract_words(documents.select(text_hash.alias("doc_id"), "text"))
    replacements = (
        lookup(words, broadcast_if_small(roots), ["word"], "inner")
        .groupBy(F.col("doc_id").alias("version"))
        .agg(
            F.map_from_entries(F.collect_set(F.struct("word", "root"))).alias("changes")
        )
    )
    rows = documents.select(text_hash.alias("version"), F.struct("*").alias("row"))
    text = F.col("row.text").cast("string")
    affected_text = F.when(F.isnotnull("changes"), F.make_valid_utf8(text))
    normalised_text = F.arrow_udf(rewrite_batch, "string")(affected_text, "changes")
    return unpack_row(
        lookup(rows, replacements, ["version"]), text=F.coalesce(normalised_text, text)
    )
