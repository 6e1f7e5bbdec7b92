"""Corpus pipeline: language filtering, deduplication, decontamination, PII redaction and mixing.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
preserve extra columns regardless of name and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.llm.corpus import load, stored
from crestcast.llm.decontamination import drop_contaminated
from crestcast.llm.language_id import filter_by_language_score, train_language_model
from crestcast.llm.mixing import apply_mix, plan_mix
from crestcast.llm.pii import redact_personal_data, train_span_classifier
from crestcast.llm.queries import MAX_COPIES, MIX_BUDGET, SOURCE_WEIGHTS
from crestcast.llm.simhash import drop_near_duplicates

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass `MIN_LANGUAGE_SCORE` for one of the corpus languages.

    Null texts and texts with no letters are always dropped. If no text has a `lang` label to train
    on, nothing else is dropped. Otherwise, texts whose top language fits no better than chance are
    dropped too. Each row is scored on its text alone, even if it is a duplicate or has no id or
    `lang`.
    """
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null and empty texts form one cluster. Duplicate rows are kept once, and rows with a null id
    are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap the `benchmark` table. Keep all others, including null texts."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. All rows are kept, and texts without PII are unchanged."""
    return redact_personal_data(docs, train_span_classifier(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance the sources, numbering each document's copies in `copy_no`.

    Null is treated as a separate source. Rows that share an id count as one document, and rows
    with a null id are dropped.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents`, writing each stage to the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
