"""Brute-force reference implementations of the operators. Documents are (id, text) pairs."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

Docs = Sequence[tuple]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def find_repeated_positions(items: Sequence, size: int, counts: Counter) -> set[int]:
    starts = (
        start
        for start, window in enumerate(sliding_windows(items, size))
        if counts[window] > 1
    )
    return {start + offset for start in starts for offset in range(size)}


def are_similar(left: set, right: set, threshold: float) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(str(threshold)) * (
        len(left) + len(right) - overlap
    )


def count_ngrams(texts: Sequence[str | None], order: int) -> Counter:
    """Count n-grams up to length ``order``. The empty tuple maps to the total word count."""
    counts = Counter()
    for tokens in map(lowered_words, texts):
        counts.update(
            ngram
            for size in range(1, order + 1)
            for ngram in sliding_windows(tokens, size)
        )
        counts[()] += len(tokens)
    return counts


def compute_backoff_stats(text: str | None, counts: Counter, order: int) -> tuple:
    def score(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    text = lowered_words(text)
    ngrams = [tuple(text[max(0, end - order) : end]) for end in range(1, len(text) + 1)]
    n_unknown = sum(not counts[ngram[-1:]] for ngram in ngrams)
    n_backed_off = sum(not counts[ngram] for ngram in ngrams if len(ngram) > 1)
    return (
        len(text),
        n_unknown,
        n_backed_off,
        float(sum(math.log10(score(g)) for g in ngrams)),
    )


def without_repeated_spans(docs: Docs, size: int) -> list[tuple]:
    """Remove repeated spans and return (id, word count, removed count, remaining words) rows."""
    counts = Counter(
        window for _, text in docs for window in sliding_windows(words(text), size)
    )
    rows = []
    for doc_id, text in docs:
        removed_positions = find_repeated_positions(words(text), size, counts)
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        rows.append((doc_id, len(words(text)), len(removed_positions), remaining_words))
    return rows


def without_similar_lines(docs: Docs, threshold: float) -> list[tuple]:
    seen, rows = [], []
    for doc_id, text in sorted(docs):
        remaining_lines = []
        for line in text.split("\n"):
            tokens = set(words(line.lower()))
            if not any(
                are_similar(tokens, seen_tokens, threshold) for seen_tokens in seen
            ):
                remaining_lines.append(line)
            seen.append(tokens)
        rows.append((doc_id, "\n".join(remaining_lines)))
    return rows


def shingle_groups(docs: Docs, size: int, threshold: float) -> list[tuple]:
    """Return (id, shingle count, connected component, degree) rows for the similarity graph."""
    shingles = {}
    for doc_id, text in docs:
        text = lowered_words(text)
        shingles[doc_id] = (
            set(sliding_windows(text, min(size, len(text)))) if text else set()
        )
    edges = [
        pair
        for pair in combinations(shingles, 2)
        if are_similar(*map(shingles.get, pair), threshold)
    ]
    components = {doc_id: doc_id for doc_id in shingles}
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def base_counts(text: str | None) -> tuple:
    text, all_words = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    n_repeated = len(
        find_repeated_positions(all_words, 8, Counter(sliding_windows(all_words, 8)))
    )
    return (
        len(all_words),
        sum(map(len, all_words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeated,
        len(all_words) < 20 or 100 * n_repeated > 30 * len(all_words),
    )


def normalized(text: str | None) -> str:
    return " ".join(
        words(re.sub(f"[{re.escape(string.punctuation)}]", " ", text or ""))
    ).lower()


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
