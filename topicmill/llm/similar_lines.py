"""Remove near-duplicate lines using an exact set-similarity join.

The join follows Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). Each
line's tokens are sorted by ascending frequency and only the *prefix* is indexed, since similar
lines must share a prefix token. Candidate pairs must also pass the *length* and *position* filters.
A 128-bit signature further bounds their overlap before Jaccard similarity is verified on the actual
words. Only built-in Spark functions are used.

Lines are tokenized once, into one hash per distinct word, and text is looked up again only for the
few lines that pass the filters. Collisions between truncated hashes can only add candidate pairs.

One earlier match is enough to remove a line, so each token's postings are probed in *tiers* of
increasing size (the ``wave`` column) and a line stops probing after its first match. A cluster of
near duplicates is resolved against its first member, and only unmatched lines probe every tier.

The *line key* consists of two numbers that sort in corpus order: ``doc`` and ``line``. The latter
packs the document's text hash into the upper 32 bits and the line number into the lower 32.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from topicmill.cluster.layout import lookup
from topicmill.llm.frames import (
    configured,
    to_keyed_documents,
    let,
    materialize,
    materialize_with_cleanup,
    from_keyed_documents,
)

_LINE_KEY_COLUMNS = ["doc", "line"]
_DOCUMENT_KEY_COLUMNS = ["doc", "text_hash"]
_CONTROL_WHITESPACE = "\t\x0b\x0c\r"
_FREQUENCY_BUCKET_BITS = 18
_TIER_GROWTH_FACTOR = 128.0
# Spark has no codegen for lambdas, so unroll the leading words. This covers most lines entirely.
_MAX_CODEGEN_WORDS = 96

# The JVM lowercases accented text 3x faster than ICU. ANSI mode is off so casts truncate hashes.
_HASHING_CONF = {
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.ansi.enabled": "false",
}
# Every counting task fills and shuffles all buckets, so fit them in one hash map and use large splits.
_COUNTING_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_FREQUENCY_BUCKET_BITS),
    "spark.sql.files.maxPartitionBytes": "128m",
}
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on ``\\n`` and words are compared in lowercase. A line is earlier if it is in a
    document with a lower id or comes first in the same document, even if it is itself removed.
    Blank lines are always retained. The threshold is precise to six decimal places.

    Returns the rows and columns of ``docs`` with the cleaned ``text``, plus ``n_lines`` and
    ``n_removed``, overwriting any columns with those names. Null text stays null and, like empty
    text, has zero lines. A null id is treated as the lowest possible id, and ties are broken by
    text hash. Rows with the same id and text are treated as one document and get the same result.
    Empty input produces empty output.
    """
    spark = docs.sparkSession
    threshold_fraction = Fraction(threshold).limit_denominator()
    if not 0 < threshold_fraction <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    doc_id = F.coalesce("key.doc_id", F.lit(-(1 << 63))).alias("doc")
    keyed_docs = to_keyed_documents(docs).select("*", doc_id, "key.text_hash")
    with configured(spark, _HASHING_CONF):
        retained = materialize_with_cleanup(
            spark,
            lambda: _get_retained_line_numbers(keyed_docs, threshold_fraction),
            "kept-lines",
        )

    def select_retained_lines(lines: Column) -> Column:
        blank_line_numbers = F.transform(
            lines, lambda line, number: F.when(_is_blank(line), number)
        )
        line_numbers = F.concat(
            F.coalesce("kept", F.array()), F.array_compact(blank_line_numbers)
        )
        retained_lines = F.transform(
            F.sort_array(line_numbers), lambda number: lines[number]
        )
        return F.when(F.size("kept") == F.size(lines), lines).otherwise(retained_lines)

    all_lines = F.when(F.col("text") == "", F.array()).otherwise(F.split("text", "\n"))
    split_docs = keyed_docs.join(
        retained.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS, "left"
    ).withColumn("lines", all_lines)
    cleaned_docs = split_docs.withColumn(
        "staying", let(F.col("lines"), select_retained_lines)
    )
    n_lines = F.size("lines").cast("bigint")
    counts = n_lines.alias("n_lines"), (n_lines - F.size("staying")).alias("n_removed")
    return from_keyed_documents(
        cleaned_docs.withColumn("text", F.array_join("staying", "\n")), docs, *counts
    )


def _get_retained_line_numbers(keyed_docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each document's retained non-blank line numbers in the ``kept`` column."""
    lines = _deduplicate_lines(keyed_docs)
    postings = _assign_length_bands(_build_prefix_postings(lines, threshold), threshold)
    # With XOR, a line's first occurrence sets its bit and a near-duplicate match clears it.
    toggles = _decode_line_id(
        lines.select(_LINE_KEY_COLUMNS).union(
            _find_near_duplicate_lines(postings, keyed_docs, threshold)
        )
    )
    blocks = toggles.repartition(*_DOCUMENT_KEY_COLUMNS).groupBy(
        *_DOCUMENT_KEY_COLUMNS, F.expr("number & -64 AS start")
    )
    masks = blocks.agg(
        F.expr("bit_xor(shiftleft(1L, number)) AS mask"), F.max("number").alias("end")
    )
    line_numbers = F.expr(
        "filter(sequence(start, end), number -> getbit(mask, number - start) = 1)"
    )
    return masks.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        F.flatten(F.collect_list(line_numbers)).alias("kept")
    )


def _decode_line_id(line_keys: DataFrame) -> DataFrame:
    """Unpack ``line`` into additional ``text_hash`` and ``number`` columns."""
    line_number = f"int(line & {(1 << 32) - 1}) AS number"
    return line_keys.selectExpr("*", "int(line >> 32) AS text_hash", line_number)


def _encode_line_id() -> Column:
    return F.expr("shiftleft(bigint(text_hash), 32) + number AS line")


def _normalize_line(text: Column) -> Column:
    """Lowercase a line and convert control whitespace to spaces, checking first as that is cheaper."""
    has_control_whitespace = reduce(
        operator.or_, (text.contains(char) for char in _CONTROL_WHITESPACE)
    )
    replaced = F.regexp_replace(text, f"[{_CONTROL_WHITESPACE}]", " ")
    return F.lower(F.when(has_control_whitespace, replaced).otherwise(text))


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" " + _CONTROL_WHITESPACE)) == ""


def _split_head_and_tail(items: Column) -> tuple[list[Column], Column]:
    """Split an array into one column per leading element (null if out of bounds) and a tail array."""
    head = [F.get(items, index) for index in range(_MAX_CODEGEN_WORDS)]
    return head, F.slice(items, _MAX_CODEGEN_WORDS + 1, F.size(items))


def _hash_words(words: Column) -> Column:
    head, tail = _split_head_and_tail(words)
    head_hashes = F.slice(F.array(*map(F.xxhash64, head)), 1, F.size(words))
    all_hashes = F.concat(head_hashes, F.transform(tail, lambda word: F.xxhash64(word)))
    return F.when(F.size(words) > _MAX_CODEGEN_WORDS, all_hashes).otherwise(head_hashes)


def _xor_hash_bits(hashes: Column, to_bit: Callable[[Column], Column]) -> Column:
    """Apply ``to_bit`` to each hash and XOR the results, treating nulls as zero."""
    head, tail = _split_head_and_tail(hashes)
    zero = F.lit(0).cast("bigint")
    tail_bits = F.aggregate(
        tail, zero, lambda acc, x: acc.bitwiseXOR(F.coalesce(to_bit(x), zero))
    )
    terms = [*map(to_bit, head), F.when(F.size(hashes) > _MAX_CODEGEN_WORDS, tail_bits)]
    terms = [F.coalesce(term, zero) for term in terms]
    while len(terms) > 1:
        terms = [
            reduce(lambda a, b: a.bitwiseXOR(b), pair) for pair in batched(terms, 2)
        ]
    return terms[0]


def _deduplicate_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return the earliest key and the word-set ``hashes`` of each distinct non-blank line.

    Exact duplicates are identified by a 64-bit hash of the line together with all its word hashes.
    """
    lines = keyed_docs.select(
        *_DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("number", "text"),
    )
    words = F.split(_normalize_line(F.col("text")), " ").alias("words")
    lines = lines.filter(~_is_blank(F.col("text")))
    lines = lines.select(
        "doc", _encode_line_id(), F.xxhash64("text").alias("digest"), words
    )
    # Deduplicate words on the full 64-bit hash. The filters need only 32 bits.
    distinct_hashes = F.array_remove(
        F.array_distinct(_hash_words(F.col("words"))), F.xxhash64(F.lit(""))
    )
    hashed = lines.withColumn(
        "hashes", distinct_hashes.cast(ArrayType(IntegerType(), False))
    )
    first_occurrences = hashed.groupBy("digest", "hashes").agg(
        F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("place")
    )
    return materialize(
        first_occurrences.select("place.*", "hashes"), "lines", **_UNCOMPRESSED_OPTIONS
    )


def _build_frequency_sketch(lines: DataFrame) -> Column:
    """Build a fixed-size array of log word counts per hash bucket, stored in the upper 32 bits.

    Bucket collisions are safe: any token order gives exact results as long as all lines share it.
    """
    spark = lines.sparkSession
    n_buckets = 1 << _FREQUENCY_BUCKET_BITS
    buckets = lines.selectExpr("explode(hashes) AS hash").selectExpr(
        f"hash & {n_buckets - 1} AS cell"
    )
    all_buckets = spark.range(n_buckets).selectExpr("int(id)", "1")
    counts = (
        buckets.groupBy("cell").count().union(all_buckets).groupBy("cell").sum("count")
    )
    # Pack the bucket index above a 10-bit log count so a numeric sort orders the counts by bucket.
    entries = counts.toDF("cell", "n").selectExpr(
        "1024L * cell + floor(16 * log2(n)) AS entry"
    )
    log_counts = "transform(sort_array(collect_list(entry)), entry -> entry % 1024 << 32) AS levels"
    with configured(spark, _COUNTING_CONF):
        return materialize(entries.agg(F.expr(log_counts)), "commonness").scalar()


def _build_prefix_postings(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per line and prefix ``token``, with its ``position`` among the ``n`` tokens.

    Each word flips one signature bit: the sign of its hash selects ``low`` or ``high``, and the
    lowest six bits give the bit index.
    """

    def to_signature_bit(word_hash: Column) -> Column:
        return F.call_function("shiftleft", F.expr("1L"), word_hash)

    token = (
        f"coalesce(commonness[hash & {(1 << _FREQUENCY_BUCKET_BITS) - 1}] + hash, 0L)"
    )
    max_distance = 1 - threshold
    prefix_size = f"int(size(hashes) * {max_distance.numerator}L div {max_distance.denominator}) + 1"
    prefix = f"slice(sort_array(transform(hashes, hash -> {token})), 1, {prefix_size}) AS prefix"
    # Keep these non-nullable, or the join's null checks would be pushed down and recompute them.
    line_features = lines.withColumn(
        "commonness", _build_frequency_sketch(lines)
    ).select(
        *_LINE_KEY_COLUMNS,
        F.expr("coalesce(size(hashes), 0L) AS n"),
        _xor_hash_bits(F.col("hashes"), to_signature_bit).alias("both"),
        _xor_hash_bits(
            F.col("hashes"),
            lambda word_hash: F.when(word_hash < 0, to_signature_bit(word_hash)),
        ).alias("low"),
        F.expr(prefix),
    )
    tokens = F.posexplode_outer("prefix").alias("position", "token")
    return line_features.select(
        *_LINE_KEY_COLUMNS, "n", "low", F.expr("both ^ low AS high"), tokens
    )


def _assign_length_bands(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Add a length band to the ``token`` join key so lines of very different lengths never join.

    A pair joins in the band of its longer line, so each posting is replicated into higher bands,
    up to that of the longest match its position allows.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_length = (
        f"greatest(n, {numerator + denominator} * (n - position) div {numerator} - n)"
    )
    # An eighth root grows much like a logarithm and is far faster to compute in Spark.
    min_band, max_band = (
        f"floor(11 * sqrt(sqrt(sqrt({size}))))" for size in ("n", max_length)
    )
    bands = F.expr(f"explode_outer(sequence({min_band}, {max_band}))")
    token = F.expr("coalesce(token + shiftleft(band, 48), 0L)")
    return postings.withColumn("band", bands).withColumn("token", token).drop("band")


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Check that postings ``a`` and ``b`` pass the prefix, signature, length and position filters."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    hamming_distance = "bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)"
    return F.expr(f"""
        a.token = b.token
        AND {numerator + denominator}L * ({hamming_distance}) <= {denominator - numerator} * (a.n + b.n)
        AND {denominator} * least(a.n, b.n) >= {numerator} * greatest(a.n, b.n)
        AND {numerator + denominator} * least(a.n - a.position, b.n - b.position) >= {numerator} * (a.n + b.n)
    """)


def _find_near_duplicate_lines(
    postings: DataFrame, keyed_docs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the key of every line that is a near duplicate of an earlier line."""
    is_candidate = _is_candidate_pair(threshold) & F.expr(
        "a.line != b.line OR a.doc != b.doc"
    )
    candidates = postings.alias("a").join(
        postings.hint("merge").alias("b"), is_candidate, "left_semi"
    )
    candidates = materialize(
        _assign_tiers(materialize(candidates, "live-postings")), "waves"
    )
    texts = materialize(
        _lookup_line_texts(candidates.select(_LINE_KEY_COLUMNS).distinct(), keyed_docs),
        "live-lines",
    )

    is_earlier_candidate = _is_candidate_pair(threshold) & F.expr(
        "(b.doc, b.line) < (a.doc, a.line)"
    )
    pair_columns = [
        "a.doc",
        "a.line",
        "b.doc earlier_doc",
        "b.line earlier_line",
        "a.n + b.n total",
    ]
    probes = candidates.filter("wave > 0")
    matches = candidates.select(_LINE_KEY_COLUMNS).limit(0)
    for tier in range(candidates.agg(F.max("wave") + 1).first()[0] or 0):
        if tier:
            probes = materialize(
                probes.join(matches, _LINE_KEY_COLUMNS, "left_anti"), "seekers"
            )
        pairs = probes.alias("a").join(
            candidates.filter(F.col("wave") == tier).alias("b"), is_earlier_candidate
        )
        tier_matches = _verify_candidate_pairs(
            pairs.selectExpr(*pair_columns).distinct(), texts, threshold
        )
        matches = matches.union(materialize(tier_matches, "matches"))
    return matches


def _assign_tiers(postings: DataFrame) -> DataFrame:
    """Assign each token's first posting to tier 0 and hash the rest into tiers of 128, 16,384, ..."""
    line_key = F.struct(*_LINE_KEY_COLUMNS)
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("crowd"), F.min(line_key).alias("first")
    )
    hash_rank = (
        F.pmod(F.xxhash64(*_LINE_KEY_COLUMNS), F.lit(1 << 40))
        / (1 << 40)
        * F.col("crowd")
    )
    hashed_tier = F.ceil(F.log(_TIER_GROWTH_FACTOR, F.greatest(hash_rank, F.lit(2.0))))
    tier = F.when(line_key == F.col("first"), 0).otherwise(hashed_tier)
    return (
        lookup(postings, token_stats, "token")
        .withColumn("wave", tier)
        .drop("crowd", "first")
    )


def _lookup_line_texts(line_keys: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Return the normalized ``text`` for each line key."""
    line_numbers = (
        _decode_line_id(line_keys)
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list("number").alias("numbers"))
    )
    docs = keyed_docs.join(
        line_numbers.hint("rebalance").hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers", lambda n: F.struct(n.alias("number"), lines[n].alias("text"))
        )

    lines = docs.select(
        *_DOCUMENT_KEY_COLUMNS, F.inline(let(F.split("text", "\n"), select_lines))
    )
    texts = lines.select(
        "doc", _encode_line_id(), _normalize_line(F.col("text")).alias("text")
    )
    return texts.dropDuplicates(_LINE_KEY_COLUMNS)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct keys of the later lines in pairs that meet the Jaccard threshold."""
    earlier_texts = texts.toDF("earlier_doc", "earlier_line", "earlier_text")
    text_pairs = pairs.join(earlier_texts, ["earlier_doc", "earlier_line"]).join(
        texts, _LINE_KEY_COLUMNS
    )
    shared_words = F.array_intersect(F.split("text", " "), F.split("earlier_text", " "))
    overlap = F.size(F.array_remove(shared_words, "")).cast("bigint")
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        text_pairs.filter(
            (numerator + denominator) * overlap >= numerator * F.col("total")
        )
        .select(_LINE_KEY_COLUMNS)
        .distinct()
    )
