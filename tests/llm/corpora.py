"""Small synthetic corpora for the tests."""

import os
import random
from collections.abc import Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playstrata.sources.workspace import small_table

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR"
)

SYLLABLES = "ka lo mi ru sé tor van ü pel dri os na".split()

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = """
    key _note0 _NOTE1 a b block chunk conversation count digest doc_tokens draw fingerprint first
    hashes host ids item_id keep label length number part path position range_id rank rows rule
    score site start total trained traits verdict _word _bits with.dot
""".split()


def make_text(seed: object, num_words: int) -> str:
    """Generate random words. Texts with different seeds share no long word n-grams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_lines(seed: object, num_lines: int) -> list[str]:
    return [make_text((seed, i), 9) for i in range(num_lines)]


# Nulls, blanks, duplicate texts, rows and IDs, unusual characters and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r\n "),
    (4, "one"),
    (5, "Two WORDS"),
    (
        6,
        "É é İ ß\u00a0no-break\u2028space \x00 \U0001f600 <|endoftext|> it's  12,5\r\n\n  x",
    ),
    (7, "the same text\nin two documents"),
    (8, "the same text\nin two documents"),
    (9, "a row that\nis there twice"),
    (9, "a row that\nis there twice"),
    (10, make_text("first of one id", 30)),
    (10, make_text("second of one id", 30)),
    (None, make_text("no id", 30)),
    (None, None),
    (-(2**63), make_text("lowest id", 12)),
    (2**63 - 1, make_text("highest id", 12)),
    (11, "\n".join(make_lines("long", 4000))),
    (12, "x" * 30_000),
]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return small_table(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
