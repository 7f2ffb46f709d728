"""Test the pipeline and the predefined queries on synthetic tables with injected data quality issues."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import (
    arrow_table,
    assert_rows_equal,
    rows_of,
    assert_scalable_writes,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    TOXIC_WORDS,
    replace_random_words,
    corrupt_text,
    generate_text,
)
from topicmill.llm import queries

SOUND, JUNK, TOXIC, COPIES, LEAKS = (
    range(start, start + 120) for start in range(0, 600, 120)
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    texts = [generate_text(rng, 120, ["en", "de"][doc_id % 2]) for doc_id in range(600)]
    for doc_id in JUNK:
        texts[doc_id] = corrupt_text(rng, texts[doc_id])
    for doc_id in TOXIC:
        texts[doc_id] += f"\n\t{rng.choice(TOXIC_WORDS)} "
    for original_id, doc_id in zip(SOUND, COPIES):
        texts[doc_id] = replace_random_words(rng, texts[original_id], doc_id % 3)
    return [*texts, None, ""]


@pytest.fixture(scope="module")
def planted_folder(spark, texts, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (n, text, ["en", "de"][n % 2], "web") for n, text in enumerate(texts)
        ],
        "labels": [
            (n, int(n not in JUNK), int(n in TOXIC)) for n in range(600) if n % 3
        ],
        "benchmark": [
            (n, texts[n][100:300].upper().replace(" ", "", 2)) for n in LEAKS
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(queries.SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_writes_only_clean_originals_to_shards(
    spark, planted_folder, texts, tokenizer_folder
):
    with assert_scalable_writes():
        rows = sorted(rows_of(corpus_pipeline.run(spark, planted_folder)))
    doc_ids = [row[0] for row in rows]
    assert set(SOUND[::2]) <= set(doc_ids) <= set(SOUND)
    english_share = sum(doc_id % 2 == 0 for doc_id in doc_ids) / len(doc_ids)
    assert english_share == pytest.approx(0.55 / 0.70, abs=0.08)

    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{queries.TOKENIZER_FILE}")
    offset = 0
    for doc_id, *metadata in rows:
        tokens = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1]
        assert metadata == [offset, len(tokens), zlib.crc32(np.array(tokens, "<u4"))]
        offset += len(tokens)


def test_span_digests_match_sha256_of_remaining_words(spark, planted_folder, texts):
    expected = [
        (*counts, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *counts, remaining_words in brute_force.without_repeated_spans(
            list(enumerate(texts)), 35
        )
    ]
    assert_rows_equal(queries.repeated_span_digests(spark, planted_folder), expected)


def test_leak_report_lists_matched_benchmark_item_per_document(
    spark, planted_folder, texts
):
    report = queries.benchmark_leaks(spark, planted_folder).drop("distance")
    expected = [
        (n, True, 1, n) if n in LEAKS else (n, False, 0, None)
        for n in range(len(texts))
    ]
    assert_rows_equal(report, expected)
