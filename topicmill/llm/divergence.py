"""Quality rules that compare each document with reference distributions for its language.

Each text has two histograms: one of character classes, and one of its language's most common words
with a final bin for all others. Each is compared with the language's reference by Jensen-Shannon
distance. Short texts deviate from the reference by chance alone, so each test has a minimum length
and its threshold grows with the sampling error. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.frames import (
    WORD_PATTERN,
    let,
    materialize,
    text_or_empty,
    split_words,
)
from topicmill.operators.ranking import top_n_per_group

# Character classes. The histogram also has bins for whitespace and for all other characters.
_LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_UPPERCASE_LETTERS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_PUNCTUATION = r".,;:?'\"()\-"
_SYMBOLS = r"#*$%&|<>"

_BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 to 1, and their thresholds assume a very long text.

    ``chance_factor`` scales the expected sampling error that is added to the squared threshold. A
    language needs ``min_reference_docs`` documents that pass the base rules to have a reference.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    n_common_words: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.2
    char_test_min_chars: int = 100
    word_test_min_words: int = 50
    chance_factor: float = 2.0
    min_reference_docs: int = 10


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics for each document and decide whether to keep it.

    The reference for a ``lang`` is the mean histogram of all its documents that pass the base
    rules, taken from ``trusted`` if given and otherwise ``docs``. Returns one row per input row, with

    * ``doc_id``, ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    * ``n_dup_lines``, the non-blank lines that duplicate an earlier line, and ``n_repeat_words``,
      the words in any window of ``repeat_window`` words that occurs more than once in the text;
    * ``base_failed``, for too few words or too many repeated ones, and the overall ``kept`` flag;
    * ``char_distance`` and ``word_distance``, which are null, and count as passed, if the text is
      too short for the test or its language has no reference.

    A null text has no words and fails the base rules. A null ``lang`` is treated as an empty
    string. Ids may be null or duplicated, duplicate rows are counted separately, and extra columns
    are ignored. Empty input returns an empty result.
    """
    texts = _select_text_columns(docs)
    reference_texts = texts if trusted is None else _select_text_columns(trusted)
    common_words = materialize(
        _find_common_words(reference_texts, rules.n_common_words), "common-words"
    )
    profiles = _profile_documents(texts, common_words, rules)
    reference_profiles = (
        profiles
        if trusted is None
        else _profile_documents(reference_texts, common_words, rules)
    )
    references = materialize(
        _compute_reference_distributions(reference_profiles, rules), "references"
    )

    char_distance = _distance("char_counts", "char_shares", rules.char_test_min_chars)
    word_distance = _distance("word_counts", "word_shares", rules.word_test_min_words)
    chars_pass = _is_within_threshold(
        "char_distance", "char_counts", rules.max_char_distance, rules
    )
    words_pass = _is_within_threshold(
        "word_distance", "word_counts", rules.max_word_distance, rules
    )
    passes_rules = (~F.col("base_failed") & chars_pass & words_pass).alias("kept")
    return (
        profiles.join(references, "lang", "left")
        .withColumns({"char_distance": char_distance, "word_distance": word_distance})
        .select(
            "doc_id",
            *_BASE_COUNT_COLUMNS,
            "base_failed",
            passes_rules,
            "char_distance",
            "word_distance",
        )
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return F.sqrt(F.abs(_array_sum(terms)))


def _select_text_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text_or_empty()
    )


def _find_common_words(texts: DataFrame, n_words: int) -> DataFrame:
    """Return each language's top word hashes by document frequency. Ties go to the lower hash."""
    words = texts.select(
        "lang", F.explode(F.array_distinct(split_words(F.col("text")))).alias("word")
    )
    counts = words.groupBy("lang", F.xxhash64("word").alias("word")).count()
    top_words = top_n_per_group(counts, ["lang"], [F.desc("count"), "word"], n_words)
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )


def _profile_documents(
    texts: DataFrame, common_words: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each document's counts and histograms in a single pass."""
    text = F.col("text")
    words = F.col("words")
    n_words = F.col("n_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Prose is mostly lowercase letters, so stripping them makes the other classes cheap to count.
    stripped_text = F.regexp_replace(
        F.regexp_replace(text, "[a-z ]+", ""), rf"[\s{_LOWERCASE_LETTERS}]+", ""
    )
    tokenized = texts.join(common_words, "lang", "left").withColumns(
        {"words": split_words(text), "lines": lines, "marks": stripped_text}
    )
    tokenized = tokenized.withColumn(
        "hashes", F.transform(words, lambda word: F.xxhash64(word))
    )
    tokenized = tokenized.withColumn(
        "windows", _window_hashes(F.col("hashes"), rules.repeat_window)
    )
    # Sharing a projection with a lambda makes Spark compile the bins separately. In their own
    # projection, codegen would emit a single method too large for the JVM to compile.
    common_word_counts = F.array(
        *(_count_common_word(index) for index in range(rules.n_common_words))
    )
    tokenized = tokenized.withColumns(
        {
            "ordered": _sort_windows_if_duplicated(F.col("windows")),
            "hits": common_word_counts,
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_char_class(_SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("ordered"), rules.repeat_window),
    }
    with_counts = tokenized.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )

    class_counts = map(
        _count_char_class, (_UPPERCASE_LETTERS, _DIGITS, _PUNCTUATION, _SYMBOLS)
    )
    n_lowercase = F.col("word_chars") - F.length("marks")
    n_spaces = F.length(text) - F.col("word_chars")
    binned = with_counts.withColumn(
        "classes", F.array(n_lowercase, n_spaces, *class_counts)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    profiles = binned.select(
        "doc_id",
        "lang",
        *_BASE_COUNT_COLUMNS,
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        _append_remainder_bin(F.col("classes"), F.length(text)).alias("char_counts"),
        _append_remainder_bin(F.col("hits"), n_words).alias("word_counts"),
    )
    return materialize(profiles, "profiles")


def _count_char_class(characters: str) -> Column:
    return F.length(F.regexp_replace("marks", f"[^{characters}]+", ""))


def _count_common_word(index: int) -> Column:
    other_hashes = F.array_remove("hashes", F.get("common", index))
    return F.coalesce(F.size("hashes") - F.array_size(other_hashes), F.lit(0))


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    """Append a final bin so that the counts sum to ``total``."""
    return F.concat(counts, F.array((total - _array_sum(counts)).cast("bigint")))


def _window_hashes(hashes: Column, window_size: int, current_size: int = 1) -> Column:
    """Build 64-bit hashes of all ``window_size``-word windows from ``current_size``-word hashes."""
    if current_size == window_size:
        return hashes
    step = min(current_size, window_size - current_size)

    def widen_windows(current_hashes: Column) -> Column:
        shifted = F.slice(current_hashes, step + 1, F.size(current_hashes))
        return F.transform(
            shifted,
            lambda right_hash, i: F.xxhash64(F.get(current_hashes, i), right_hash),
        )

    return _window_hashes(let(hashes, widen_windows), window_size, current_size + step)


def _sort_windows_if_duplicated(windows: Column) -> Column:
    """Return sorted (``window``, ``start``) structs, or null if there are no duplicate windows."""
    entries = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(entries)
    )


def _count_repeated_words(sorted_windows: Column, window_size: int) -> Column:
    """Count the words covered by any ``window_size``-word window that occurs more than once."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(sorted_windows, index - 1)
        next_entry = F.get(sorted_windows, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(window_size)),
        )
        return _array_sum(gaps)

    starts = F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])
    return F.coalesce(let(starts, count_covered_words), F.lit(0))


def _compute_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the mean ``char_shares`` and ``word_shares`` for each language."""
    valid_profiles = profiles.filter("NOT base_failed AND n_words > 0")

    def average_histograms(counts_col: str, output_col: str) -> DataFrame:
        bins = valid_profiles.select(
            "lang",
            F.posexplode(_normalize_counts(F.col(counts_col))).alias("bin", "share"),
        )
        return (
            bins.groupBy("lang", "bin")
            .agg(F.avg("share").alias("share"), F.count("*").alias("n"))
            .filter(F.col("n") >= rules.min_reference_docs)
            .groupBy("lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("bin", "share")))["share"].alias(
                    output_col
                )
            )
        )

    return average_histograms("char_counts", "char_shares").join(
        average_histograms("word_counts", "word_shares"), "lang"
    )


def _distance(counts_col: str, reference_col: str, min_total: int) -> Column:
    distance = jensen_shannon_distance(
        _normalize_counts(F.col(counts_col)), F.col(reference_col)
    )
    return F.when(_array_sum(F.col(counts_col)) >= max(min_total, 1), distance)


def _is_within_threshold(
    distance_col: str, counts_col: str, threshold: float, rules: QualityRules
) -> Column:
    # For n samples over k bins, the expected squared distance is (k - 1) / (8 n ln 2).
    sampling_error = F.try_divide(
        F.size(counts_col) - 1, 8 * math.log(2) * _array_sum(F.col(counts_col))
    )
    within_threshold = (
        F.col(distance_col) ** 2 <= threshold**2 + rules.chance_factor * sampling_error
    )
    return F.coalesce(within_threshold, F.lit(True))


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
