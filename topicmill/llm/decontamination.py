"""Detect benchmark contamination in documents with approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so by the pigeonhole principle every
match contains one piece unchanged. An Aho-Corasick automaton finds the pieces of all items, and the
text around a hit is verified with the bit-parallel edit distance of Myers (1999).

Short pieces produce many false positives. The principle also holds for *segments* of consecutive
pieces: some segment of ``g`` pieces matches with fewer than ``g`` edits. A segment fits in a machine
word, so a vectorized check can filter a chunk's hits, leaving few to verify against the whole item.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.chunks import Columns, map_text_chunks
from topicmill.llm.frames import to_keyed_documents, materialize, from_keyed_documents
from topicmill.llm.words import segment_offsets, segment_positions

Bits = TypeVar("Bits", int, np.ndarray)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_SEGMENT_CHARS = 32
_FOLDED_ALPHABET_SIZE = 128
_HITS_PER_BATCH = 1 << 14

_MATCH_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: int>, item_id bigint, distance bigint"
)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id`` and ``distance`` of each item found in the text.

    Both texts are lowercased, and ASCII punctuation and whitespace collapse to single spaces. An
    item matches if its edit distance to some substring of the document is at most ``error_rate``
    times its length. Items shorter than ``min_chars`` after normalization would match by chance and
    are skipped. Items are sent to the tasks in blocks of about ``block_chars``, one scan per block.

    All rows and columns are preserved, except that an existing ``matches`` column is replaced. The
    array is sorted, and empty for uncontaminated, blank or null text. Ids may be null or duplicated,
    and duplicate rows get the same result. Items that share an id report their minimum distance.
    Either input may be empty.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("the error rate must be in [0, 0.5)")
    keyed_docs = to_keyed_documents(docs)
    items = (
        items.select(F.col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    items = materialize(items, "items")
    n_blocks = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    )

    def scan_block(block: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        matcher = _Matcher(block_items.toArrow(), error_rate, max(min_chars, 1))
        return materialize(
            map_text_chunks(
                keyed_docs.select("key", "text"), matcher.search, _MATCH_SCHEMA
            ),
            "matches",
        )

    matches = reduce(DataFrame.union, map(scan_block, range(n_blocks)))
    best_matches = matches.groupBy("key", "item_id").agg(
        F.min("distance").alias("distance")
    )
    match_list = F.sort_array(F.collect_list(F.struct("item_id", "distance"))).alias(
        "matches"
    )
    annotated = keyed_docs.join(
        materialize(best_matches.groupBy("key").agg(match_list), "leaks"), "key", "left"
    )
    return from_keyed_documents(
        annotated, docs, F.coalesce("matches", F.array()).alias("matches")
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.1
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, with their columns unchanged."""
    keyed_docs = to_keyed_documents(docs).withColumn("doc_id", F.col("key.doc_id"))
    return from_keyed_documents(
        find_benchmark_items(keyed_docs, items, error_rate).filter("size(matches) = 0"),
        docs,
    )


def iter_edit_distances(
    match_masks: Iterable[Bits], length: Bits, high_bit: Bits
) -> Iterator[Bits]:
    """Yield a pattern's minimum edit distance to any substring ending at each text character.

    ``match_masks`` has one bitmask per text character, marking where it occurs in the pattern.
    ``high_bit`` is the bit for the pattern's last position. Works on integers of any width, and
    element-wise on integer arrays.
    """
    ones = high_bit | (high_bit - 1)
    vert_pos = ones
    vert_neg = ones ^ ones
    distance = length
    for mask in match_masks:
        diag_zero = (((mask & vert_pos) + vert_pos) ^ vert_pos) | mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos & high_bit != 0) - (horiz_neg & high_bit != 0)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & ones
        vert_neg = horiz_pos & diag_zero & ones
        yield distance


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join(text.translate(_PUNCTUATION_TO_SPACE).split()).decode()
        for text in lowercased
    ]


def _fold_characters(text: str) -> np.ndarray:
    """Map characters to small integer codes. Collisions can only add false-positive candidates."""
    return (
        np.frombuffer(text.encode("utf-32-le"), "<u4") % _FOLDED_ALPHABET_SIZE
    ).astype(np.uint8)


class _Matcher:
    """A search index over the pieces and segments of one block of benchmark items."""

    def __init__(self, items: pa.Table, error_rate: float, min_chars: int):
        self.ids = items["item_id"].to_pylist()
        self.texts = _normalize_texts(items["text"])
        self.budgets = [int(round(error_rate * len(text), 9)) for text in self.texts]
        segments, postings = [], defaultdict(list)
        for item, text in enumerate(self.texts):
            if len(text) >= min_chars:
                for bounds in _compute_segment_boundaries(
                    len(text), self.budgets[item] + 1
                ):
                    for start, end in zip(bounds, bounds[1:]):
                        postings[text[start:end]].append(
                            (len(segments), end - bounds[0])
                        )
                    segments.append(
                        (
                            item,
                            bounds[0],
                            min(bounds[-1] - bounds[0], _SEGMENT_CHARS),
                            len(bounds) - 2,
                        )
                    )

        self.runs = np.array(segments, np.int32).reshape(-1, 4)
        self.equals = np.zeros((len(segments), _FOLDED_ALPHABET_SIZE), np.uint32)
        for char_masks, (item, start, length, _) in zip(self.equals, segments):
            position_bits = 1 << np.arange(length, dtype=np.uint32)
            np.add.at(
                char_masks,
                _fold_characters(self.texts[item][start : start + length]),
                position_bits,
            )
        self.uses = np.array(list(chain(*postings.values())), np.int64).reshape(-1, 2)
        self.use_offsets = segment_offsets(
            [len(piece_postings) for piece_postings in postings.values()]
        )
        self.pieces = ahocorasick.Automaton()
        for piece_id, piece in enumerate(postings):
            self.pieces.add_word(piece, piece_id)
        self.pieces.make_automaton()

    def search(self, chunk: pa.RecordBatch) -> Columns:
        texts = _normalize_texts(chunk["text"])
        text_starts = segment_offsets([len(text) + 1 for text in texts])
        candidates = set()
        for hit_ends, items, item_starts in self._plausible_hits("\n".join(texts)):
            doc_indices = np.searchsorted(text_starts, hit_ends) - 1
            starts = item_starts - text_starts[doc_indices]
            candidates.update(
                zip(doc_indices.tolist(), items.tolist(), starts.tolist())
            )

        doc_indices, item_ids, distances = [], [], []
        for (doc, item), hits in groupby(sorted(candidates), lambda hit: hit[:2]):
            distance = self._distance(item, texts[doc], [start for _, _, start in hits])
            if distance <= self.budgets[item]:
                doc_indices.append(doc)
                item_ids.append(self.ids[item])
                distances.append(distance)
        keys = chunk["key"].take(np.array(doc_indices, np.int64))
        return {"key": keys, "item_id": item_ids, "distance": distances}

    def _plausible_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield end offsets, item indices and item start offsets for hits whose segment matches."""
        if not len(self.runs):
            return
        codes = _fold_characters(text)
        raw_hits = chain.from_iterable(self.pieces.iter(text))
        hits = np.fromiter(raw_hits, np.int64).reshape(-1, 2)
        for batch_start in range(0, len(hits), _HITS_PER_BATCH):
            last_positions, piece_ids = hits[
                batch_start : batch_start + _HITS_PER_BATCH
            ].T
            n_postings = self.use_offsets[piece_ids + 1] - self.use_offsets[piece_ids]
            posting_indices = np.repeat(
                self.use_offsets[piece_ids], n_postings
            ) + segment_positions(n_postings)
            (segments, ends_in_segment), ends = self.uses[posting_indices].T, np.repeat(
                last_positions + 1, n_postings
            )
            items, starts_in_item, lengths, max_edits = self.runs[segments].T
            window_starts, row_offsets = (
                ends - ends_in_segment - max_edits,
                segments * _FOLDED_ALPHABET_SIZE,
            )
            match_masks = (
                self.equals.take(
                    row_offsets + codes.take(window_starts + offset, mode="clip")
                )
                for offset in range((lengths + 2 * max_edits).max())
            )
            high_bits = 1 << (lengths - 1).astype(np.uint32)
            passed = (
                reduce(np.minimum, iter_edit_distances(match_masks, lengths, high_bits))
                <= max_edits
            )
            yield ends[passed], items[passed], (
                ends - ends_in_segment - starts_in_item
            )[passed]

    def _distance(self, item: int, text: str, starts: Sequence[int]) -> int:
        """Return the item's minimum edit distance to the text near ``starts`` (sorted ascending)."""
        pattern = self.texts[item]
        max_edits = self.budgets[item]
        char_masks = defaultdict(int)
        for position, character in enumerate(pattern):
            char_masks[character] |= 1 << position
        windows = []
        for start in starts:
            overlaps = windows and start - max_edits <= windows[-1].stop
            window_start = (
                windows.pop().start if overlaps else max(start - max_edits, 0)
            )
            windows.append(slice(window_start, start + len(pattern) + max_edits))
        high_bit = 1 << len(pattern) - 1
        window_masks = (map(char_masks.__getitem__, text[window]) for window in windows)
        return min(
            min(iter_edit_distances(masks, len(pattern), high_bit))
            for masks in window_masks
        )


def _compute_segment_boundaries(length: int, n_pieces: int) -> list[list[int]]:
    """Split a text into near-equal pieces and return the piece boundaries within each segment."""
    bounds = [length * piece // n_pieces for piece in range(n_pieces + 1)]
    n_segments = math.ceil(
        n_pieces / max(1, _SEGMENT_CHARS // math.ceil(length / n_pieces))
    )
    first_pieces = [
        n_pieces * segment // n_segments for segment in range(n_segments + 1)
    ]
    return [
        bounds[first : last + 1] for first, last in zip(first_pieces, first_pieces[1:])
    ]
