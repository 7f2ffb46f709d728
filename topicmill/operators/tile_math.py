"""NumPy and Arrow kernels that compute one tile of a sparse matrix product.

Spark partitions the matrices into tiles, shuffles them and merges the results; see ``scoring`` and
``overlap``. Within a tile, terms are summed in arrays and never become Spark rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Working set size limits.
_CELLS_PER_CHUNK = 1 << 17
_TERMS_PER_CHUNK = 1 << 20
_DENSE_BYTES = 32 << 20

# Cost of processing one sparse term, expressed as an equivalent number of dense cells.
_CELLS_PER_SORTED_TERM = 40
_CELLS_PER_SCATTERED_TERM = 256

_LARGE_WEIGHT = 255
_PRODUCT_TIE_MARGIN = 1e-8
_CANDIDATE_FIELDS = ["topic", "score", "word_count"]


class SparseRows:
    """A compressed sparse row (CSR) matrix with ``width`` columns."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ):
        self.lengths = lengths
        self.columns = columns
        self.values = values
        self.width = width
        self.starts = np.cumsum(lengths) - lengths

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated indices into ``columns`` and ``values`` for the given rows."""
        return _ranges(self.starts[rows], self.lengths[rows])

    def not_positive(self, rows: np.ndarray) -> SparseRows:
        """Return an indicator matrix of the non-positive stored values in the given rows."""
        lengths = np.zeros(len(rows), np.int64)
        columns = np.zeros(0, np.uint8)
        for chunk in _chunks(
            self.lengths[rows] > 0, self.lengths[rows], _CELLS_PER_CHUNK
        ):
            positions, values = self.terms(rows[chunk], chunk)
            row_idx, col_idx = np.divmod(positions[values <= 0], self.width)
            np.add.at(lengths, row_idx, 1)
            columns = _extended(columns, col_idx)
        return SparseRows(lengths, columns, np.ones(len(columns), np.uint8), self.width)

    def terms(
        self, rows: np.ndarray, target_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat positions and values of ``rows``, remapped to ``target_rows``."""
        cells = self.cells(rows)
        row_starts = np.repeat(target_rows * self.width, self.lengths[rows])
        return row_starts + self.columns[cells], self.values[cells]

    def add_up(
        self, rows: np.ndarray, target_rows: np.ndarray, height: int
    ) -> np.ndarray:
        """Scatter-add ``rows`` into the ``target_rows`` of a new dense matrix."""
        sums = np.bincount(
            *self.terms(rows, target_rows), minlength=height * self.width
        )
        return sums.astype(float, copy=False).reshape(height, self.width)

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """Return the given rows as a dense matrix."""
        return self.add_up(rows, np.arange(len(rows)), len(rows))


class _PackedWeights:
    """A growable weight array. Large values are stored separately to keep the main dtype narrow."""

    def __init__(self):
        self._capped = np.zeros(0, np.uint8)
        self._large = np.zeros(0, np.uint8)
        self._large_cells = np.zeros(0, np.int64)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest dtype that can represent all of the weights."""
        return np.promote_types(self._capped.dtype, self._large.dtype)

    def extend(self, weights: np.ndarray) -> None:
        large = np.flatnonzero(weights >= _LARGE_WEIGHT)
        self._large_cells = _extended(self._large_cells, len(self._capped) + large)
        self._large = _extended(self._large, weights[large])
        self._capped = _extended(self._capped, np.minimum(weights, _LARGE_WEIGHT))

    def __getitem__(self, cells: np.ndarray) -> np.ndarray:
        capped = self._capped[cells]
        weights = capped.astype(float, copy=False)
        large = np.flatnonzero(capped == _LARGE_WEIGHT)
        weights[large] = self._large[np.searchsorted(self._large_cells, cells[large])]
        return weights


class _PackedLists:
    """Concatenated posting lists for the topics in ``roster``, in the narrowest dtypes that fit."""

    def __init__(self, roster: pa.StructArray):
        self.roster = roster
        self.words = []
        self.facts = {}
        self.lengths = np.zeros(0, np.int32)
        self.columns = np.zeros(0, np.uint8)
        self.values = _PackedWeights()

    def extend(self, lists: pa.Table) -> None:
        """Append posting lists for new words. A word may span several input rows."""
        lists = lists.take(
            pc.sort_indices(lists["word"])[: len(lists) - lists["word"].null_count]
        )
        word_ids = pc.dictionary_encode(
            lists["word"].combine_chunks()
        ).indices.to_numpy()
        starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        columns = pc.index_in(
            pc.list_flatten(lists["ids"]), self.roster.field("topic_id")
        )
        self.words.append(lists["word"].take(starts).combine_chunks())
        for name in lists.drop_columns(["word", "ids", "weights"]).column_names:
            existing = self.facts.get(name, np.zeros(0))
            self.facts[name] = _extended(existing, lists[name].to_numpy()[starts])
        self.lengths = _extended(
            self.lengths, np.add.reduceat(_lengths(lists["ids"]), starts)
        )
        self.columns = _extended(self.columns, columns.to_numpy())
        self.values.extend(_items(lists["weights"]))


class _Shard(SparseRows):
    """Word-by-topic weights for the topics in ``roster``, with per-word metadata in ``facts``.

    Weights are stored raw and scaled on read, so that most counts take only one byte.
    """

    def __init__(self, lists: _PackedLists):
        super().__init__(
            lists.lengths, lists.columns, lists.values, max(1, len(lists.roster))
        )
        self.roster = lists.roster
        self.facts = lists.facts
        self._words = lists.words
        self._divisors = self.roster.field("divisor").to_numpy()
        self._scales = self.facts["scale"]

    def rows_of(self, words: pa.ChunkedArray) -> np.ndarray:
        """Return each word's row index, or -1 if it is not in the shard.

        The hash table is built on the input words rather than the shard's vocabulary.
        """
        words = pc.dictionary_encode(words.combine_chunks(), null_encoding="encode")
        dict_idx = pc.index_in(pa.chunked_array(self._words), words.dictionary)
        rows = np.full(len(words.dictionary), -1, np.int32)
        rows[dict_idx.drop_null().to_numpy()] = np.flatnonzero(
            dict_idx.is_valid().to_numpy()
        )
        return rows[words.indices.to_numpy()]

    def terms(
        self, rows: np.ndarray, target_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = self.cells(rows)
        lengths = self.lengths[rows]
        columns = self.columns[cells].astype(np.intp)
        scales = self._scales[rows].repeat(lengths)
        values = self.values[cells] / self._divisors[columns] * scales
        return np.repeat(target_rows * self.width, lengths) + columns, values

    def listed(self, rows: np.ndarray) -> np.ndarray:
        """Return the given rows as a dense matrix of raw weights, keeping their narrow dtype."""
        matrix = np.zeros((len(rows), self.width), self.values.dtype)
        lengths = self.lengths[rows]
        for chunk in _chunks(lengths > 0, lengths, _CELLS_PER_CHUNK):
            cells = self.cells(rows[chunk])
            matrix[chunk.repeat(lengths[chunk]), self.columns[cells]] = self.values[
                cells
            ]
        return matrix

    def scale(self, raw_weights: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
        """Scale the ``raw_weights`` of ``rows`` and write the result to ``out``."""
        # Avoid dividing by zero: a topic with no tokens has divisor 0 and only empty cells.
        np.divide(
            raw_weights, np.where(self._divisors == 0, 1, self._divisors), out=out
        )
        out *= self._scales[rows, None]


class Scores(NamedTuple):
    """Sparse scores ordered by message and column, with each message's count of matched columns."""

    messages: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_hit: np.ndarray

    def best(self, top_k: int, decimals: int) -> Scores:
        """Return each message's ``top_k`` cells by rounded score, breaking ties by lower column."""
        order = np.lexsort(
            (-np.floor(self.values * 10.0**decimals + 0.5), self.messages)
        )
        ranks = np.arange(len(order)) - np.searchsorted(self.messages, self.messages)
        top = order[ranks < top_k]
        return Scores(
            self.messages[top], self.columns[top], self.values[top], self.n_hit
        )


class _SparseSums:
    """Sort-based score aggregation, suited to messages that match only a few of many topics."""

    def __init__(self, weights: SparseRows):
        self._weights = weights

    def __call__(
        self, words: np.ndarray, messages: np.ndarray, n_messages: int
    ) -> Scores:
        positions, values = self._weights.terms(words, messages)
        cells, term_to_cell = np.unique(positions, return_inverse=True)
        messages, columns = np.divmod(cells, self._weights.width)
        n_hit = np.bincount(messages, minlength=n_messages)
        return Scores(messages, columns, np.bincount(term_to_cell, values), n_hit)


class _DenseSums:
    """Dense score aggregation with a cell per topic. Returns only potential top-k cells."""

    def __init__(self, weights: _Shard, top_k: int, decimals: int):
        self._weights = weights
        self._top_k = top_k
        self._tie_margin = 2 * 10.0**-decimals
        # Cache the densest rows in dense form, within a memory budget, as they sum much faster.
        eligible = np.flatnonzero(weights.lengths >= max(96, weights.width // 12))
        max_dense_rows = _DENSE_BYTES // (8 * weights.width)
        densest = eligible[np.argsort(-weights.lengths[eligible])[:max_dense_rows]]
        self._fullest = densest
        self._full_rows = weights.listed(densest)
        self._full_row_of = np.full(len(weights.lengths), -1, np.int32)
        self._full_row_of[densest] = np.arange(len(densest))
        # A positive score implies a match. Matches on non-positive weights are tracked separately.
        self._silent_hits = weights.not_positive(densest)
        # Preallocate buffers for the largest chunk, as page faults cost more than the arithmetic.
        max_chunk_rows = _CELLS_PER_CHUNK // weights.width + 2
        self._scaled, self._product = np.empty((2, max_chunk_rows, weights.width))

    def __call__(
        self, words: np.ndarray, messages: np.ndarray, n_messages: int
    ) -> Scores:
        sums = np.zeros((n_messages, self._weights.width))
        has_nonpositive = np.zeros(sums.shape, bool)
        dense = self._full_row_of[words] >= 0
        self._add_full_rows(
            sums, has_nonpositive, self._full_row_of[words[dense]], messages[dense]
        )
        self._add_terms(sums, has_nonpositive, words[~dense], messages[~dense])

        is_hit = sums > 0
        if has_nonpositive.any():
            is_hit |= has_nonpositive
            sums[~is_hit] = -np.inf

        # The k-th largest segment maximum is a cheap lower bound on the k-th largest score.
        segment_starts = np.arange(
            0, sums.shape[1], max(1, sums.shape[1] // (4 * self._top_k))
        )
        maxima = np.sort(np.maximum.reduceat(sums, segment_starts, axis=1), axis=1)
        cutoff = maxima[:, -self._top_k :][:, :1] - self._tie_margin
        messages, columns = np.divmod(
            np.flatnonzero((sums >= cutoff) & is_hit), sums.shape[1]
        )
        n_hit = np.bitwise_count(np.packbits(is_hit, axis=1)).sum(
            axis=1, dtype=np.int64
        )
        return Scores(messages, columns, sums[messages, columns], n_hit)

    def _add_full_rows(
        self,
        sums: np.ndarray,
        has_nonpositive: np.ndarray,
        rows: np.ndarray,
        messages: np.ndarray,
    ) -> None:
        """Add dense rows to ``sums`` in chunks, as scaled rows take eight bytes per cell."""
        unique, inverse = np.unique(rows, return_inverse=True)
        step = max(1, _CELLS_PER_CHUNK // max(sums.shape))
        for start in range(0, len(unique), step):
            batch = unique[start : start + step]
            mask = (start <= inverse) & (inverse < start + step)
            counts = np.zeros((len(sums), len(batch)))
            np.add.at(counts, (messages[mask], inverse[mask] - start), 1)
            scaled = self._scaled[: len(batch)]
            self._weights.scale(
                self._full_rows[batch], self._fullest[batch], out=scaled
            )
            sums += np.matmul(counts, scaled, out=self._product[: len(sums)])

        lengths = self._silent_hits.lengths[rows]
        width = self._weights.width
        has_nonpositive[messages[lengths == width]] = True
        for chunk in _chunks(
            (0 < lengths) & (lengths < width), lengths, _CELLS_PER_CHUNK
        ):
            has_nonpositive.ravel()[
                self._silent_hits.terms(rows[chunk], messages[chunk])[0]
            ] = True

    def _add_terms(
        self,
        sums: np.ndarray,
        has_nonpositive: np.ndarray,
        words: np.ndarray,
        messages: np.ndarray,
    ) -> None:
        """Add sparse terms in chunks, as a single message may match all of a tile's postings."""
        lengths = self._weights.lengths[words]
        for chunk in _chunks(lengths > 0, lengths, _CELLS_PER_CHUNK):
            positions, values = self._weights.terms(words[chunk], messages[chunk])
            np.add.at(sums.ravel(), positions, values)
            has_nonpositive.ravel()[positions[values <= 0]] = True


def tile_scorer(
    top_k: int, decimals: int, sum_cols: list[str], schema: pa.Schema
) -> Callable:
    """Build the Arrow UDF that finds a shard's ``top_k`` topics for each message in a block.

    The UDF is called once per piece of a tile and keeps only the weights between calls. A tile
    starts with an ``index`` row whose ``roster`` lists the shard's topics, sorted by name. The
    posting lists follow, then the messages. The ``sum_cols`` are also summed for each message.
    """
    postings = shard = get_dense_sums = None

    def score_piece(messages: pa.Table, index: pa.Table) -> pa.Table:
        nonlocal postings, shard, get_dense_sums
        if index["roster"].null_count < len(index):
            postings = _PackedLists(pc.list_flatten(index["roster"]).combine_chunks())
            shard = get_dense_sums = None
        elif postings is None or (shard and len(index)):
            raise RuntimeError("the pieces of a tile came out of order")
        if len(index):
            postings.extend(
                index.select(["word", "scale", "ids", "weights", *sum_cols])
            )
        if len(messages) == 0:
            return schema.empty_table()
        if shard is None:
            shard = _Shard(postings)
            get_dense_sums = cache(partial(_DenseSums, shard, top_k, decimals))
            # Arrow's pool would otherwise retain the pieces' memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()

        words = shard.rows_of(pc.list_flatten(messages["words"]))
        msg_ids = np.repeat(
            np.arange(len(messages), dtype=np.int32), _lengths(messages["words"])
        )
        set_ids, words, msg_ids = _distinct_sets(
            words[words >= 0], msg_ids[words >= 0], len(messages)
        )
        n_sets = set_ids.max() + 1
        best = _best_scores(
            shard, get_dense_sums, words, msg_ids, n_sets, top_k, decimals
        )

        topics, word_metadata = shard.roster, shard.facts
        names, sizes = (
            topics.field(name).take(best.columns) for name in ("topic", "word_count")
        )
        entries = pc.make_struct(
            names, best.values, sizes, field_names=_CANDIDATE_FIELDS
        )
        offsets = np.searchsorted(best.messages, np.arange(n_sets + 1))
        candidates, n_hit = (
            pa.ListArray.from_arrays(offsets, entries).take(set_ids),
            best.n_hit,
        )
        sums = (
            np.bincount(msg_ids, word_metadata[name][words], n_sets)
            for name in sum_cols
        )
        per_message = (per_set[set_ids] for per_set in (n_hit, *sums))
        result = [messages["row_id"], messages["carried"], candidates, *per_message]
        return pa.table(result, names=schema.names).cast(schema)

    return score_piece


def _extended(array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Append ``values`` in place unless they need a wider dtype. ``array`` must have no views."""
    size, values = len(array), _narrowed(values)
    array = array.astype(np.promote_types(array.dtype, values.dtype), copy=False)
    array.resize(size + len(values), refcheck=False)
    array[size:] = values
    return array


def _narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned integer dtype, if the cast is lossless."""
    if not np.all((values >= 0) & (values < 2.0**32) & (values == np.floor(values))):
        return values
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _distinct_sets(
    words: np.ndarray, msg_ids: np.ndarray, n_messages: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate the messages' word lists.

    Returns each message's set id, the words of the distinct sets and the set id of each such word.
    """
    offsets = np.searchsorted(msg_ids, np.arange(n_messages + 1)) * words.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words)]
    word_lists = pa.Array.from_buffers(pa.large_binary(), n_messages, buffers)
    set_ids = pc.dictionary_encode(word_lists).indices.to_numpy()
    is_first = (np.diff(np.maximum.accumulate(set_ids), prepend=-1) > 0)[msg_ids]
    return set_ids, words[is_first], set_ids[msg_ids[is_first]].astype(np.int64)


def _best_scores(
    weights: SparseRows,
    get_dense_sums: Callable[[], _DenseSums],
    words: np.ndarray,
    msg_ids: np.ndarray,
    n_messages: int,
    top_k: int,
    decimals: int,
) -> Scores:
    """Compute top-k scores from (word, message id) pairs, in chunks that fit the CPU cache."""
    n_terms = np.bincount(msg_ids, weights.lengths[words], n_messages)
    sparse_cost = _CELLS_PER_SORTED_TERM * (n_terms.sum() // n_messages + 1)
    # Sort-based aggregation needs all of a message's terms in memory at once.
    is_sparse = sparse_cost < weights.width and n_terms.max() <= _TERMS_PER_CHUNK
    aggregate = _SparseSums(weights) if is_sparse else get_dense_sums()
    # A long message reaches a chunk's term limit before its cell limit.
    cell_fraction = (sparse_cost if is_sparse else weights.width) / _CELLS_PER_CHUNK
    chunk_fractions = np.maximum(cell_fraction, n_terms / _TERMS_PER_CHUNK)
    results = []
    for chunk in _chunks(chunk_fractions > 0, chunk_fractions, 1):
        start = chunk[0]
        span = slice(*np.searchsorted(msg_ids, [start, start + len(chunk)]))
        scores = aggregate(words[span], msg_ids[span] - start, len(chunk))
        results.append(
            scores._replace(messages=scores.messages + start).best(top_k, decimals)
        )
    return Scores(*map(np.concatenate, zip(*results)))


def product_finder(
    n_blocks: int, width: int, min_product: float, top_k: int | None
) -> Callable:
    """Build the Arrow UDF that multiplies two topic blocks and yields qualifying topic id pairs."""

    def find_pairs(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, left_block, right_block = (part.as_py() for part in key)
        tile = _product_tile(batches, width)
        if left_block == right_block:
            np.fill_diagonal(tile, 0)
        mask = (tile > 0) & (tile >= min_product)
        if top_k and top_k < width:
            row_cutoff = np.sort(tile, axis=1)[:, [-top_k]]
            column_cutoff = np.sort(tile, axis=0)[[-top_k]]
            mask &= tile >= np.minimum(row_cutoff, column_cutoff) - _PRODUCT_TIE_MARGIN
        rows, columns = np.nonzero(np.triu(mask) if left_block == right_block else mask)
        yield pa.record_batch(
            {
                "left_id": rows * n_blocks + left_block,
                "right_id": columns * n_blocks + right_block,
                "product": tile[rows, columns],
            }
        )

    return find_pairs


def _product_tile(batches: Iterable[pa.RecordBatch], width: int) -> np.ndarray:
    """Sum the outer products of each feature's left and right vectors, one batch at a time."""
    tile = np.zeros((width, width))
    for batch in batches:
        left, right = (_strips(batch, side, width) for side in ("left", "right"))
        n_terms = left.lengths * right.lengths
        is_dense = n_terms * _CELLS_PER_SCATTERED_TERM > tile.size
        for rows in _chunks(is_dense, np.full(len(batch), width)):
            tile += left.dense(rows).T @ right.dense(rows)
        for rows in _chunks(~is_dense, n_terms):
            right_rows = np.repeat(rows, left.lengths[rows])
            left_cells = np.repeat(left.cells(rows), right.lengths[right_rows])
            right_cells = right.cells(right_rows)
            positions = left.columns[left_cells] * width + right.columns[right_cells]
            np.add.at(
                tile.ravel(),
                positions,
                left.values[left_cells] * right.values[right_cells],
            )
    return tile


def _chunks(
    mask: np.ndarray, sizes: np.ndarray, chunk_size: int = _TERMS_PER_CHUNK
) -> list[np.ndarray]:
    """Split the row indices selected by ``mask`` into chunks of bounded total size."""
    rows = np.flatnonzero(mask)
    chunk_ids = np.cumsum(sizes[rows]) // chunk_size
    return np.split(rows, np.flatnonzero(np.diff(chunk_ids)) + 1) if len(rows) else []


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _strips(batch: pa.RecordBatch, side: str, width: int) -> SparseRows:
    columns = batch[f"{side}_slots"]
    values = batch[f"{side}_values"]
    return SparseRows(_lengths(columns), _items(columns), _items(values), width)


def _lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def _items(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
