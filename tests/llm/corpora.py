"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import table
from topicmill.llm.queries import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r ",
    "one",
    "ÉCOLE école\x0bno\xa0break \x00 😀 漢字",
    "x" * 70_000,
]
SYLLABLES = {
    "en": ["th", "an", "er", "ing", "ou", "st"],
    "de": ["sch", "ei", "ung", "ge", "ä", "lich"],
    "fr": ["eau", "è", "que", "oi", "ment", "le"],
}
TOXIC_WORDS = ["blorpish", "zankwad", "grubnik"]

# Intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "other",
    "null",
    "words",
    "lines",
    "kept",
    "block",
    "categories",
    "a.b",
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate text in a synthetic language where short words recur far more often than long ones."""
    lengths = rng.choices([1, 2, 3, 4, 5], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with placeholders."""
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def corrupt_text(rng: random.Random, text: str) -> str:
    """Apply a random corruption: pipe separators, all caps with exclamations, or word repetition."""
    words = text.split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a three-partition DataFrame from rows of id, text and optional language and source."""
    return table(spark, SCHEMAS["documents"], rows).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(result: DataFrame, *exclude: str):
    rows = result.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS if name not in exclude)
    ).collect()
    assert {value for row in rows for value in row} == {"mine"}
