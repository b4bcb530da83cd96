"""Detect and remove benchmark contamination in documents.

A sliding window of roughly each item's length moves over every document one word at a time. When a
window's SimHash is within a small Hamming distance of the item's, the passage is verified by exact
comparison. Widths are drawn from a roughly geometric sequence so that a few cover all items: each item
uses the largest width that fits, at least 80% of its length, and all its windows of that width are
indexed. Verbatim copies are therefore always found. Its windows of a smaller width are also indexed for
exact matching, so any verbatim span covering 80% of its words is always a candidate.

A document shorter than an item contains few such windows, or none. It is also looked up in a shingle
prefix index, which finds every match that meets the similarity threshold, however it was edited.

Words are case-folded alphanumeric runs or single ideographs. Similarity is the fraction of the item's
shingles contained in a passage of the item's length. Shingles are weighted by character count to
down-weight runs of short, common words.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    floor,
    min_by,
    struct,
)

from balancete.llm.batches import lengths_to_offsets, slice_by_text_bytes
from balancete.llm.expressions import empty_if_null
from balancete.llm.hamming import HammingIndex, window_fingerprints
from balancete.llm.rows import identity, filter_by_identity
from balancete.operators.lookup import Lookup
from balancete.operators.ranking import with_position
from balancete.operators.staging import stage, stage_with_metrics

_TEXT_BYTES_AT_ONCE = 1 << 18
_WINDOW_BATCH_SIZE = 1 << 14
_IDEOGRAPHS = slice(0x2E80, 0xA000)
_LETTER = 1


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 9,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return one row per document-item match: the document's ``identity``, ``item_id``, ``similarity`` and ``first_word``.

    ``benchmark`` must have ``item_id`` and ``text``. ``first_word`` is the zero-based word offset of
    the most similar passage, with ties going to the earliest. Items with no words never match, and
    items shorter than a shingle must appear in full. Null texts are treated as empty, and long texts
    are not truncated. Duplicate documents each produce their own rows, extra columns are ignored, and
    the result is empty if either input is empty.

    Documents are never shuffled. The benchmark is sent to the executors in blocks of ``block_bytes``,
    plus at most one item, and each block requires one scan of the documents.
    """
    distinct_items = (
        benchmark.filter("text != ''")
        .selectExpr("item_id", "text", "octet_length(text) AS bytes")
        .distinct()
    )
    ranked_items = with_position(
        distinct_items, ["bytes", "item_id", "text"], running_total_of="bytes"
    )
    block = floor((col("running_total") - col("bytes")) / block_bytes).cast("int")
    items, metrics = stage_with_metrics(
        ranked_items.withColumn("block", block), blocks=collect_set("block")
    )
    texts = docs.select(
        identity().alias("identity"), empty_if_null("text").alias("text")
    )
    block_matches = (
        stage(
            _search_item_block(
                texts,
                items.filter(col("block") == block_id),
                radius,
                shingle_words,
                min_similarity,
            )
        )
        for block_id in metrics["blocks"] or [0]
    )
    return reduce(DataFrame.union, block_matches)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return one row per document with its ``doc_id``, a ``contaminated`` flag, the match count and the best match.

    ``n_items`` is the number of distinct matching item IDs. ``item_id`` and ``similarity`` describe
    the best match, with ties going to the smallest ID, and are null for clean documents. Duplicate
    rows are retained. ``options`` are passed to :func:`find_benchmark_items`.
    """
    match_summary = (
        find_benchmark_items(docs, benchmark, **options)
        .groupBy("identity")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    flagged = Lookup(match_summary, "identity").join(
        docs.select(identity().alias("identity")), "left"
    )
    return flagged.selectExpr(
        "identity.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_items`, preserving the input columns."""
    contaminated = (
        find_benchmark_items(docs, benchmark, **options).select("identity").distinct()
    )
    return filter_by_identity(docs, Lookup(contaminated, "identity"), "anti")


def select_window_width(item_words: int) -> int:
    """Return the largest width in the roughly geometric sequence that fits an item of ``item_words`` words."""
    width = 1
    while (next_width := width + max(1, width // 4)) <= item_words:
        width = next_width
    return width


def _search_item_block(
    texts: DataFrame,
    items: DataFrame,
    radius: int,
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    item_table = items.select("item_id", "text").toArrow()
    item_ids = item_table["item_id"].combine_chunks()
    index = _ItemIndex(
        item_table["text"].to_pylist(), radius, shingle_words, min_similarity
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches, _TEXT_BYTES_AT_ONCE):
            scored_candidates = index.compare(batch["text"].to_pylist())
            if matches := [
                match for match in scored_candidates if match[2] >= min_similarity
            ]:
                row_indices, item_indices, similarities, first_words = map(
                    pa.array, zip(*matches, strict=True)
                )
                columns = [
                    batch["identity"].take(row_indices),
                    item_ids.take(item_indices),
                    similarities,
                    first_words,
                ]
                yield pa.record_batch(
                    columns, ["identity", "item_id", "similarity", "first_word"]
                )

    schema = texts.select("identity").schema.add(
        "item_id", items.schema["item_id"].dataType
    )
    return texts.mapInArrow(
        search_batches, schema.add("similarity", "double").add("first_word", "long")
    )


class _TokenizedTexts:
    """A batch of texts tokenized into one flat word sequence. ``bounds`` holds each text's word offset."""

    def __init__(self, texts: Sequence[str], char_class_table: np.ndarray) -> None:
        casefolded = [text.casefold() for text in texts]
        self._text = " ".join(["", *casefolded])
        code_points = np.frombuffer(self._text.encode("utf-32-le"), np.uint32)
        char_classes = char_class_table.take(code_points)
        continues_word = (char_classes[1:] == _LETTER) & (char_classes[:-1] == _LETTER)
        starts = np.flatnonzero((char_classes[1:] > 0) & ~continues_word)
        self._starts = np.append(starts + 1, len(code_points))
        self.bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in casefolded])
        )

        # Hash each word by summing its character bigram hashes and applying the SplitMix64 finalizer.
        word_chars = code_points * (char_classes > 0)
        bigram_hashes = word_chars[1:] * (
            word_chars[:-1] * continues_word * np.uint32(0x9E3779B1)
            + np.uint32(0x85EBCA6B)
        )
        self.hashes = _splitmix64(
            np.add.reduceat(
                bigram_hashes ^ (bigram_hashes >> 15), starts, dtype=np.uint32
            ).astype(np.uint64)
        )

    def hashed_shingles(
        self, start: int, end: int, shingle_size: int
    ) -> Iterator[tuple[int, ...]]:
        """Return each shingle in the word range ``[start, end)`` as a tuple of word hashes."""
        hashes = self.hashes[start:end].tolist()
        return zip(*(hashes[offset:] for offset in range(shingle_size)), strict=False)

    def spelled(self, start: int, end: int) -> list[str]:
        """Return the words in the range ``[start, end)`` as strings."""
        segments = (
            self._text[left:right]
            for left, right in pairwise(self._starts[start : end + 1].tolist())
        )
        return ["".join(filter(str.isalnum, segment)) for segment in segments]


class _ItemIndex:
    """Search index over a block of benchmark items: window fingerprints by width, plus a shingle prefix index."""

    def __init__(
        self,
        items: Sequence[str],
        radius: int,
        shingle_words: int,
        min_similarity: float,
    ) -> None:
        self._classes = np.strings.isalnum(
            np.arange(0x110000, dtype=np.uint32).view("U1")
        ).astype(np.uint8)
        self._classes[_IDEOGRAPHS] *= 2
        self._words = _TokenizedTexts(items, self._classes)
        self._lengths = np.diff(self._words.bounds)
        self._shingle_words = shingle_words
        self._telling = _build_prefix_index(self._words, shingle_words, min_similarity)
        windows = defaultdict(list)
        for item, (start, end) in enumerate(pairwise(self._words.bounds)):
            length = end - start
            full_width = select_window_width(length)
            partial_width = select_window_width(length - length // 5)
            for width, fingerprints in window_fingerprints(
                self._words.hashes[start:end], sorted({full_width, partial_width})
            ):
                search_radius = radius if width == full_width else 0
                windows[width, search_radius].append(
                    (
                        fingerprints,
                        np.full(len(fingerprints), item),
                        np.arange(len(fingerprints)),
                    )
                )
        self._by_width = defaultdict(list)
        for (width, search_radius), entries in windows.items():
            fingerprints, item_indices, offsets = map(
                np.concatenate, zip(*entries, strict=True)
            )
            self._by_width[width].append(
                (HammingIndex(fingerprints, search_radius), item_indices, offsets)
            )

    def compare(self, texts: Sequence[str]) -> Iterator[tuple[int, int, float, int]]:
        """Yield the text index, item index, best similarity and its word offset for each candidate pair."""
        words = _TokenizedTexts(texts, self._classes)
        for (row, item), starts in self._candidates(words).items():
            (text_start, text_end), item_bounds = (
                words.bounds[row : row + 2].tolist(),
                self._words.bounds[item : item + 2].tolist(),
            )
            length = item_bounds[1] - item_bounds[0]
            shingle_size = min(self._shingle_words, length)
            best_match = (0.0, 0)
            item_shingles = set(self._words.hashed_shingles(*item_bounds, shingle_size))
            for start, end in _merge_passages(sorted(starts), length):
                start = max(start, text_start)
                end = min(end, text_end)
                # Most candidates share only common words, so skip them when the hashes show no shingle overlap.
                if item_shingles.isdisjoint(
                    words.hashed_shingles(start, end, shingle_size)
                ):
                    continue
                similarity, offset = _find_best_passage(
                    words.spelled(start, end),
                    self._words.spelled(*item_bounds),
                    shingle_size,
                )
                if similarity > best_match[0]:
                    best_match = (similarity, start + offset - text_start)
            yield row, item, *best_match

    def _candidates(self, words: _TokenizedTexts) -> dict[tuple[int, int], set[int]]:
        """Map each (text index, item index) pair to the word offsets where the item may start."""
        candidates = defaultdict(set)
        widths = list(self._by_width)
        for batch_start in range(
            0, len(words.hashes) if widths else 0, _WINDOW_BATCH_SIZE
        ):
            batch_hashes = words.hashes[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + max(widths) - 1
            ]
            for width, fingerprints in window_fingerprints(batch_hashes, widths):
                for window_indices, item_indices, offsets in self._near(
                    width, fingerprints[:_WINDOW_BATCH_SIZE]
                ):
                    starts = batch_start + window_indices
                    rows = np.searchsorted(words.bounds, starts, side="right") - 1
                    hits = np.column_stack([rows, item_indices, starts - offsets])
                    for row, item, start in hits[
                        starts + width <= words.bounds[rows + 1]
                    ].tolist():
                        candidates[row, item].add(start)
        for row, item, start in self._short_candidates(words):
            candidates[row, item].add(start)
        return candidates

    def _short_candidates(
        self, words: _TokenizedTexts
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, text start) for texts that contain a prefix shingle of a longer item."""
        for row in np.flatnonzero(
            np.diff(words.bounds) < self._lengths.max(initial=0)
        ).tolist():
            text_start, text_end = words.bounds[row : row + 2].tolist()
            for shingle in self._telling.keys() & map(
                hash, words.hashed_shingles(text_start, text_end, self._shingle_words)
            ):
                yield from (
                    (row, item, text_start)
                    for item in self._telling[shingle]
                    if text_end - text_start < self._lengths[item]
                )

    def _near(
        self, width: int, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query window indices, item indices and offsets within the items for matches within the Hamming radius."""
        for index, item_indices, offsets in self._by_width[width]:
            for window_indices, entry_indices in index.search(fingerprints):
                yield window_indices, item_indices[entry_indices], offsets[
                    entry_indices
                ]


def _build_prefix_index(
    items: _TokenizedTexts, shingle_size: int, min_similarity: float
) -> dict[int, list[int]]:
    """Build an inverted index from shingle hash to item indices for prefix filtering.

    An item's prefix consists of its rarest shingles, enough that the remaining ones together cannot reach
    ``min_similarity``. Every match contains a prefix shingle, while phrases common to many items are rarely indexed.
    """
    bounds = list(pairwise(items.bounds.tolist()))
    prefix_index = defaultdict(list)
    frequency = Counter(
        hash(shingle)
        for item_bounds in bounds
        for shingle in items.hashed_shingles(*item_bounds, shingle_size)
    )
    for item, item_bounds in enumerate(bounds):
        item_words = items.spelled(*item_bounds)
        weights = Counter()
        for i, shingle in enumerate(items.hashed_shingles(*item_bounds, shingle_size)):
            weights[hash(shingle)] += len(" ".join(item_words[i : i + shingle_size]))
        remaining_weight = total_weight = weights.total()
        for shingle in sorted(weights, key=frequency.get):
            if remaining_weight / total_weight < min_similarity:
                break
            prefix_index[shingle].append(item)
            remaining_weight -= weights[shingle]
    return dict(prefix_index)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _merge_passages(starts: Iterable[int], length: int) -> list[list[int]]:
    """Merge passages at ascending ``starts`` into intervals, padded to allow for a few inserted or deleted words."""
    padding, intervals = 1 + length // 8, []
    for start in starts:
        if not intervals or start - padding > intervals[-1][1]:
            intervals.append([start - padding, 0])
        intervals[-1][1] = start + length + padding
    return intervals


def _find_best_passage(
    text_words: list[str], item_words: list[str], shingle_size: int
) -> tuple[float, int]:
    """Return the highest shingle similarity of any item-length passage and the offset of the first to reach it."""
    text_shingles, item_shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        ]
        for words in (text_words, item_words)
    )
    missing_counts = Counter(item_shingles)
    matched_weight = 0
    best_weight = 0
    best_start = 0
    for i, incoming in enumerate(text_shingles):
        if i >= len(item_shingles):
            outgoing = text_shingles[i - len(item_shingles)]
            missing_counts[outgoing] += 1
            matched_weight -= len(outgoing) * (missing_counts[outgoing] > 0)
        matched_weight += len(incoming) * (missing_counts[incoming] > 0)
        missing_counts[incoming] -= 1
        if matched_weight > best_weight:
            best_weight = matched_weight
            best_start = max(0, i + 1 - len(item_shingles))
    return best_weight / sum(map(len, item_shingles)), best_start
