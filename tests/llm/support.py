"""Helpers for building small test corpora from synthetic text."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.sources.tables import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {"en": "th ing and ou wh ly".split(), "de": "sch ung ei ä keit pf".split()}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    score count row place key size seed start end words spans fingerprint component_id copies
    copy_no target rows found parts section rank shard block cuts n_tokens _salt
""".split()


def random_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random text that shares no word sequences with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` tuples, plus conflicting columns."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(
        create_small_df(spark, padded_rows, DOCUMENT_SCHEMA)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and long texts, a long word, a duplicate and a null ID."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        random_text(-1_000_000, 70_000),
        "x" * 100_000,
        "\0É ▁😀 İ\x85",
    ]
    duplicate_row = (-20, random_text(-2_000, 30))
    return [
        *enumerate(texts, -10),
        duplicate_row,
        duplicate_row,
        (None, random_text(-3_000, 30)),
    ]
