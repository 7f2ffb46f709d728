"""Wavelet matrix that stores the tokens of one shard.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Plane 0 stores the most
significant bit of every symbol. The symbols are then stably partitioned, zeros first, and the next
plane stores their next bit. Rank (counting bits before a position) maps a position down the planes,
and select (finding the k-th bit) maps it back up, so a query costs a few steps per plane regardless
of shard length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


class BitPlane:
    """Packed bit vector with a cumulative popcount at the start of every 512-bit block."""

    def __init__(self, packed: bytes):
        self.packed = packed
        padding = bytes(_BLOCK_BITS // 8 - len(packed) % (_BLOCK_BITS // 8))
        self._words = np.frombuffer(packed + padding, "<u8")
        popcounts = (
            np.bitwise_count(self._words)
            .reshape(-1, _WORDS_PER_BLOCK)
            .sum(1, dtype=np.int64)
        )
        self._ones_before = np.cumsum(popcounts) - popcounts

    def bits(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self._words.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        n_ones = self._ones_before[blocks]
        for word in range(_WORDS_PER_BLOCK):
            n_bits = np.clip(bit_offsets - 64 * word, 0, 64).astype(np.uint64)
            n_ones += np.bitwise_count(
                self._words[blocks * _WORDS_PER_BLOCK + word] << 64 - n_bits
            )
        return n_ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_starts = np.arange(len(self._ones_before)) * _BLOCK_BITS
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            n_ones = self.rank(positions + step)
            positions += step * (
                (n_ones if bit else positions + step - n_ones) <= ranks
            )
        return positions


class WaveletMatrix:
    """A sequence of ``length`` token ids. Symbol ``i`` encodes the token ``alphabet[i]``."""

    def __init__(self, alphabet: np.ndarray, planes: Sequence[bytes], length: int):
        self.alphabet, self.length = alphabet, length
        self.planes = [BitPlane(packed) for packed in planes]
        self._n_zeros = [
            length - plane.rank(np.array([length]))[0] for plane in self.planes
        ]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from token ids.

        Frequent tokens get low symbols, which keeps the first planes sparse and compressible.
        """
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = token_to_symbol[tokens], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet, planes, len(tokens))

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from last to first."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane, n_zeros in reversed(self._levels()):
            bits = plane.bits(self.length)
            restored = np.empty_like(symbols)
            restored[np.flatnonzero(~bits)] = symbols[:n_zeros]
            restored[np.flatnonzero(bits)] = symbols[n_zeros:] | (1 << shift)
            symbols = restored
        return self.alphabet.astype("<u4")[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for _, plane, n_zeros in self._levels():
            bits = plane.at(positions)
            n_ones = plane.rank(positions)
            symbols = 2 * symbols + bits
            positions = np.where(bits, n_zeros + n_ones, positions - n_ones)
        return self.alphabet[symbols]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if token not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        ends = self._descend(self._symbol(token), np.append(positions, 0))
        return ends[:-1] - ends[-1]

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        if token not in self.alphabet:
            return np.zeros(0, np.int64)
        symbol = self._symbol(token)
        positions = np.arange(*self._descend(symbol, np.array([0, self.length])))
        for shift, plane, n_zeros in reversed(self._levels()):
            bit = symbol >> shift & 1
            positions = plane.select(bit, positions - bit * n_zeros)
        return positions

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for shift, plane, n_zeros in self._levels():
            n_ones = plane.rank(positions)
            positions = n_zeros + n_ones if symbol >> shift & 1 else positions - n_ones
        return positions

    def _symbol(self, token: int) -> int:
        return int(np.argmax(self.alphabet == token))

    def _levels(self) -> list[tuple[int, BitPlane, int]]:
        return list(zip(reversed(range(len(self.planes))), self.planes, self._n_zeros))
