"""Remove repeated text spans using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by the same offset, smaller than the period. Short n-grams (*anchors*) are hashed only
at covered positions, about a quarter of the total, yet any two identical windows contain an anchor
at the same offset. Only duplicate anchors are extended to the surrounding windows for comparison.

Both comparisons look for *unique* hashes. This takes a single aggregation with a map-side combine
and avoids pair generation or a join on the hash, so it scales to any number of copies of a span.
"""

from __future__ import annotations

from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.chunks import Columns, map_text_chunks, with_computed_columns
from topicmill.llm.frames import to_keyed_documents, materialize, from_keyed_documents
from topicmill.llm.words import (
    WordSpans,
    to_list_array,
    list_lengths,
    segment_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    full_window_mask,
    ngram_hashes,
)

_MAX_PERIOD = 21
_POSITION_SCHEMA = "doc_id bigint, text_hash int, place int"
_SPAN_REMOVAL_SCHEMA = """
    text string, n_words bigint, n_removed bigint,
    removed_spans array<struct<start: bigint, end: bigint>>
"""


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document, and duplicates are detected
    on the original input. Windows are compared by a 128-bit hash, without normalizing the words.
    Whitespace in the remaining text is preserved.

    Returns the rows and columns of ``docs`` with the cleaned ``text``, plus ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based word positions, end exclusive), overwriting any
    columns with those names. Null text stays null and has zero words. Ids may be null or
    non-unique, and duplicate rows count as repeats. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    period = max(1, min(_MAX_PERIOD, window * 3 // 5))
    finder = _RepeatedSpanFinder(window, period, difference_cover(period))
    keyed_docs = to_keyed_documents(docs)
    texts = keyed_docs.select("key", "text")

    anchors = map_text_chunks(texts, finder.anchors, f"hash bigint, {_POSITION_SCHEMA}")
    unique_anchors = _find_unique_positions(anchors, ["hash"], "lone_anchors")
    texts_with_anchors = texts.join(unique_anchors, "key", "left")
    windows = map_text_chunks(
        texts_with_anchors,
        finder.extend,
        f"hash bigint, second_hash bigint, {_POSITION_SCHEMA}",
    )
    unique_windows = _find_unique_positions(
        windows, ["hash", "second_hash"], "lone_windows"
    )

    docs_with_bitmaps = keyed_docs.join(unique_anchors, "key", "left").join(
        unique_windows, "key", "left"
    )
    cleaned_docs = with_computed_columns(
        docs_with_bitmaps, finder.cut, _SPAN_REMOVAL_SCHEMA
    )
    return from_keyed_documents(
        cleaned_docs, docs, "n_words", "n_removed", "removed_spans"
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover all residues modulo ``period``."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _find_unique_positions(
    hashed: DataFrame, hash_columns: list[str], output_column: str
) -> DataFrame:
    """Return a sparse bitmap per document ``key`` of the positions with a globally unique hash."""
    position_aggs = [
        F.min(column).alias(column) for column in ("doc_id", "text_hash", "place")
    ]
    unique_positions = (
        hashed.groupBy(*hash_columns)
        .agg(F.count("*").alias("n"), *position_aggs)
        .filter("n = 1")
    )
    slots = unique_positions.groupBy(
        "doc_id", "text_hash", F.shiftright("place", 6).alias("slot")
    ).agg(F.bit_or(F.expr("shiftleft(1L, place & 63)")).alias("bits"))
    slots_by_doc = slots.groupBy(F.struct("doc_id", "text_hash").alias("key"))
    return materialize(
        slots_by_doc.agg(F.collect_list(F.struct("slot", "bits")).alias(output_column)),
        output_column,
    )


class _RepeatedSpanFinder(NamedTuple):
    """Per-chunk passes that hash anchors, hash candidate windows and remove repeated spans."""

    window: int
    period: int
    cover: tuple[int, ...]

    def anchors(self, chunk: pa.RecordBatch) -> Columns:
        words = WordSpans.of(chunk["text"])
        starts = np.flatnonzero(self._is_anchor(words))
        hashes = ngram_hashes(words.hashes(), self.window - self.period + 1)
        return {"hash": hashes[starts].view(np.int64), **_places(chunk, words, starts)}

    def extend(self, chunk: pa.RecordBatch) -> Columns:
        words = WordSpans.of(chunk["text"])
        starts = np.flatnonzero(self._holds_shared_anchor(chunk, words))
        first_hashes, second_hashes = (
            ngram_hashes(words.hashes(seed), self.window)[starts].view(np.int64)
            for seed in (1, 2)
        )
        return {
            "hash": first_hashes,
            "second_hash": second_hashes,
            **_places(chunk, words, starts),
        }

    def cut(self, chunk: pa.RecordBatch) -> Columns:
        words = WordSpans.of(chunk["text"])
        is_unique = _bitmaps_to_word_mask(chunk["lone_windows"], words)
        is_repeat_start = self._holds_shared_anchor(chunk, words) & ~is_unique
        return _remove_flagged_words(words, _dilate_mask(is_repeat_start, self.window))

    def _is_anchor(self, words: WordSpans) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), self.cover)
        anchor_fits = full_window_mask(words.per_text, self.window - self.period + 1)
        return in_cover[segment_positions(words.per_text) % self.period] & anchor_fits

    def _holds_shared_anchor(
        self, chunk: pa.RecordBatch, words: WordSpans
    ) -> np.ndarray:
        is_shared = self._is_anchor(words) & ~_bitmaps_to_word_mask(
            chunk["lone_anchors"], words
        )
        has_shared_anchor = _dilate_mask(is_shared[::-1], self.period)[::-1]
        return has_shared_anchor & full_window_mask(words.per_text, self.window)


def _places(chunk: pa.RecordBatch, words: WordSpans, starts: np.ndarray) -> Columns:
    doc_ids, text_hashes = (
        chunk["key"].take(segment_ids(words.per_text)[starts]).flatten()
    )
    return {
        "doc_id": doc_ids,
        "text_hash": text_hashes,
        "place": segment_positions(words.per_text)[starts],
    }


def _bitmaps_to_word_mask(bitmaps: pa.ListArray, words: WordSpans) -> np.ndarray:
    """Expand per-document sparse bitmaps into a boolean mask with one entry per word."""
    slots, bits = (field.to_numpy() for field in pc.list_flatten(bitmaps).flatten())
    slot_offsets = (
        np.repeat(segment_offsets(words.per_text)[:-1], list_lengths(bitmaps))
        + 64 * slots
    )
    set_bits = np.flatnonzero(
        np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)
    )
    mask = np.zeros(len(words.starts), bool)
    mask[slot_offsets[set_bits >> 6] + (set_bits & 63)] = True
    return mask


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each true entry of ``mask`` over the next ``width - 1`` positions."""
    prefix_sums = np.cumsum(mask)
    return (
        prefix_sums
        > np.concatenate([np.zeros(width, np.int64), prefix_sums])[: len(mask)]
    )


def _remove_flagged_words(words: WordSpans, is_removed: np.ndarray) -> Columns:
    """Remove the flagged words and their trailing whitespace from each text."""
    positions = segment_positions(words.per_text)
    doc_indices = segment_ids(words.per_text)
    follows_removed = np.roll(is_removed, 1) & (positions > 0)
    first_indices = np.flatnonzero(is_removed & ~follows_removed)
    last_indices = np.flatnonzero(
        is_removed & ~np.roll(is_removed & follows_removed, -1)
    )
    next_starts = np.append(words.starts, len(words.data))[last_indices + 1]

    fragments = [[] for _ in words.per_text]
    cursors = words.text_starts[:-1].tolist()
    for doc_index, start, end in zip(
        doc_indices[first_indices], words.starts[first_indices], next_starts
    ):
        fragments[doc_index].append(words.data[cursors[doc_index] : start])
        cursors[doc_index] = end
    tails = (
        words.data[start : end - 1]
        for start, end in zip(cursors, words.text_starts[1:])
    )

    spans = pa.StructArray.from_arrays(
        [positions[first_indices], positions[last_indices] + 1], ["start", "end"]
    )
    return {
        "text": [
            b"".join([*doc_fragments, tail])
            for doc_fragments, tail in zip(fragments, tails)
        ],
        "n_words": words.per_text,
        "n_removed": segment_sums(is_removed, words.per_text),
        "removed_spans": to_list_array(
            spans, np.bincount(doc_indices[first_indices], minlength=len(fragments))
        ),
    }
