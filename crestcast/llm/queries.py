"""Queries that run each operator with production settings on the full tables in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.llm.chat import format_conversations, with_text_parts
from crestcast.llm.chat_parts import TokenCosts
from crestcast.llm.class_ngrams import score_texts, train_class_model
from crestcast.llm.corpus import in_fold, load
from crestcast.llm.decontamination import find_overlaps
from crestcast.llm.language_id import identify_languages, train_language_model
from crestcast.llm.mixing import plan_mix
from crestcast.llm.passages import find_repeated_passages
from crestcast.llm.pii import find_personal_data, train_span_classifier
from crestcast.llm.prefix_forest import nearest_neighbours
from crestcast.llm.simhash import near_duplicate_groups
from crestcast.llm.token_counts import count_tokens, load_bpe_merger, make_token_counter

CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a class bigram model trained on 6/7 of the corpus."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    model = train_class_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 of its base spans."""
    docs = load(spark, data_dir, "documents")
    detections = find_personal_data(docs, train_span_classifier(docs))
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each id divisible by 100."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings, 10
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a passage from a benchmark item, allowing word substitutions."""
    return find_overlaps(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the corpus size."""
    plan = plan_mix(
        load(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as chat markup, with loss spans, attachments and token counts."""
    turns = load(spark, data_dir, "conversations")
    typed_turns = with_text_parts(turns) if "text" in turns.columns else turns
    return format_conversations(
        typed_turns, TokenCosts(make_token_counter(spark, load_bpe_merger()))
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 4/5 of the corpus."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 4,096-token context window."""
    counts = count_tokens(load(spark, data_dir, "documents"), load_bpe_merger())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words duplicated from an earlier document, allowing edits."""
    return find_repeated_passages(load(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest `doc_id` in its near-duplicate group."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
