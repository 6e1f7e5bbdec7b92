"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | class of word)

A text is tokenised into ASCII-lowercased words plus one end token. Words are identified by a 64-bit
hash. Exchange clustering assigns classes to units: a word seen at least `min_count` times is its
own unit, while rarer words, whose contexts are too sparse, share one unit per suffix bucket. Counts
are still kept per word.

The vocabulary grows with the corpus, so it stays a table. Only the most frequent words are
broadcast, which resolves most tokens map-side and removes the hot keys from the join with the rest.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.llm.batches import Batches, partial_key_counts, rebatch_by_text_size
from crestcast.llm.corpus import stored, select_texts, text_or_empty
from crestcast.llm.exchange import exchange_classes
from crestcast.llm.words import Words, split_on_whitespace
from crestcast.operators.joins import salted_join

# Absolute discount: taken from each known word's count and given to one unseen word of its class.
DISCOUNT = 0.4

_END_TOKEN = 0
_SUFFIX_BYTES = 3


@dataclass(frozen=True)
class ClassSpec:
    """Hyperparameters for model size and transition smoothing."""

    classes: int = 32
    sweeps: int = 4
    min_count: int = 10
    endings: int = 1024
    # Weight of the class unigram distribution in each transition probability.
    interpolation: float = 0.05
    broadcast_words: int = 1 << 19
    # Words are reassigned in blocks, with one block per this many distinct bigrams.
    block_pairs: int = 1 << 18


@dataclass(frozen=True)
class Lexicon:
    """Broadcast word hashes and counts, by descending count. The top `frequent` words are units."""

    entries: Broadcast
    frequent: int
    endings: int

    @property
    def units(self) -> int:
        """Number of units: the end token, frequent words and suffix buckets, in id order."""
        return 1 + self.frequent + self.endings

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's hash, unit id and count. Tokens not in the lexicon have count 0."""
        index, counts = self.entries.value
        tokens = _hash_tokens(words)
        positions = index.get_indexer(tokens)
        suffix_buckets = (words.endings(_SUFFIX_BYTES) % self.endings).view(np.int64)
        suffix_units = np.insert(
            1 + self.frequent + suffix_buckets, words.bounds[1:], 0
        )
        units = np.where(
            (positions >= 0) & (positions <= self.frequent), positions, suffix_units
        )
        return tokens, units, np.where(positions >= 0, counts[positions], 0)


@dataclass(frozen=True)
class ClassModel:
    """A trained model: the `count` per `word`, the class per unit, and the class bigram counts.

    `classes` covers the units in the lexicon. `more_classes` maps each `word` that is a unit
    outside the lexicon to its class, in the `value` column.
    """

    vocabulary: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    classes: np.ndarray
    more_classes: DataFrame
    bigrams: np.ndarray
    interpolation: float

    def transitions(self) -> np.ndarray:
        """Return the smoothed transition matrix, indexed by [previous class, next class]."""
        class_counts = self.bigrams.sum(axis=1)
        unigram_probs = (class_counts + 1) / (class_counts + 1).sum()
        bigram_probs = (self.bigrams + unigram_probs) / (class_counts + 1)[:, None]
        return (
            1 - self.interpolation
        ) * bigram_probs + self.interpolation * unigram_probs


def train_class_model(docs: DataFrame, spec: ClassSpec = ClassSpec()) -> ClassModel:
    """Train on the full `text` of every row, including duplicates. Null is treated as empty."""
    texts = docs.select(text_or_empty())

    def count_words(batches: Batches) -> Batches:
        tokenised = (
            split_on_whitespace(batch["text"])
            for batch in rebatch_by_text_size(batches)
        )
        return partial_key_counts(map(_hash_tokens, tokenised), "word")

    vocabulary = _sum_partial_counts(
        texts.mapInArrow(count_words, "word bigint, count bigint"), "word"
    )
    lexicon, n_tokens, vocab_size = _build_lexicon(vocabulary, spec)
    overflow_units = _get_overflow_units(lexicon, vocabulary, spec.min_count)
    n_units = lexicon.units + overflow_units.count()

    def encode_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        # A batch ends with an end token, which np.roll wraps around to precede the first word.
        hashes, units, _ = lexicon.look_up(split_on_whitespace(batch["text"]))
        units = _overlay_chunk_values(units, hashes, batch)
        return np.roll(units, 1) * n_units + units

    def count_bigrams(batches: Batches) -> Batches:
        return partial_key_counts(
            map(encode_bigrams, rebatch_by_text_size(batches)), "pair"
        )

    enriched = _join_unlisted_values(texts, lexicon, overflow_units)
    unit_bigrams = _sum_partial_counts(
        enriched.mapInArrow(count_bigrams, "pair bigint, count bigint"), "pair"
    )
    classes, assignments, class_bigrams = exchange_classes(
        unit_bigrams,
        n_units,
        lexicon.units,
        spec.classes,
        spec.sweeps,
        spec.block_pairs,
    )
    word_classes = overflow_units.withColumnRenamed("value", "unit").join(
        assignments, "unit"
    )
    params = (
        classes,
        word_classes.select("word", F.col("home").alias("value")),
        class_bigrams,
    )
    return ClassModel(
        vocabulary, n_tokens, vocab_size, lexicon, *params, spec.interpolation
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return the log10 probability `score` of each text, one row per input row regardless of id.

    `n_tokens` counts all tokens and `n_known` those seen in training. `base_score` is the log10
    probability under an add-one unigram model, and `perplexity` is derived from `score`. A null or
    empty text has only the end token. Scores are always finite, even with no training data.
    """
    scored = _score_by_lexicon(select_texts(docs), model)
    scored = stored(
        scored.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )
    # Words outside the lexicon were scored as unseen. Correct for those in the full vocabulary.
    lexicon_misses = scored.select("row", F.explode("unlisted").alias("word"))
    known_words = salted_join(lexicon_misses, model.vocabulary, ["word"], "inner")
    deltas = known_words.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more_base"),
        F.sum(F.log10(F.col("count") / DISCOUNT - 1)).alias("more_score"),
    )
    joined = (
        scored.drop("unlisted")
        .join(deltas, "row", "left")
        .fillna(0, deltas.columns[1:])
    )
    normaliser = F.col("n_tokens") * np.log10(model.tokens + model.distinct + 1).item()
    score = F.col("score") + F.col("more_score")
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        (F.col("base") + F.col("more_base") - normaliser).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _hash_tokens(words: Words) -> np.ndarray:
    return np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)


def _sum_partial_counts(partial_counts: DataFrame, key: str) -> DataFrame:
    return stored(
        partial_counts.groupBy(key).agg(F.sum("count").alias("count")), f"{key}-counts"
    )


def _build_lexicon(vocabulary: DataFrame, spec: ClassSpec) -> tuple[Lexicon, int, int]:
    """Return the lexicon, the total token count and the vocabulary size.

    A histogram of word counts with a few hundred bins gives the count threshold at which the
    lexicon fits within the broadcast limit.
    """
    by_bin = vocabulary.groupBy(F.floor(F.log2("count") * 8))
    aggregates = (
        F.min("count").alias("least"),
        F.count("*").alias("words"),
        F.sum("count"),
    )
    bins = sorted(by_bin.agg(*aggregates).collect(), reverse=True)
    cum_words = np.cumsum([0, *(row.words for row in bins)])
    top_bins = bins[: np.searchsorted(cum_words[1:], spec.broadcast_words, "right")]
    meets_threshold = F.col("count") >= top_bins[-1].least if top_bins else F.lit(False)
    top_words = vocabulary.where(
        meets_threshold | (F.col("word") == _END_TOKEN)
    ).toArrow()
    words = top_words["word"].to_numpy()
    counts = top_words["count"].to_numpy()
    order = np.lexsort((words, -counts))
    order = order[words[order] != _END_TOKEN]
    entries = (
        pd.Index(np.append(_END_TOKEN, words[order])),
        np.append(counts[words == _END_TOKEN].sum(), counts[order]),
    )
    n_frequent = int((counts[order] >= spec.min_count).sum())
    entries_bc = vocabulary.sparkSession.sparkContext.broadcast(entries)
    return (
        Lexicon(entries_bc, n_frequent, spec.endings),
        sum(row[-1] for row in bins),
        int(cum_words[-1]),
    )


def _get_overflow_units(
    lexicon: Lexicon, vocabulary: DataFrame, min_count: int
) -> DataFrame:
    """Assign a unit id, as `value`, to each frequent `word` that does not fit in the lexicon."""
    cutoff = int(lexicon.entries.value[1][1:].min(initial=np.iinfo(np.int64).max))
    words = vocabulary.where(
        F.col("count").between(min_count, cutoff - 1) & (F.col("word") != _END_TOKEN)
    )
    if words.isEmpty():
        return words.toDF("word", "value").limit(0)
    indexed = stored(words.sort("word"), "words").rdd.keys().zipWithIndex()
    units = indexed.toDF("word bigint, value bigint")
    return stored(
        units.withColumn("value", F.col("value") + lexicon.units), "word-units"
    )


def _join_unlisted_values(
    texts: DataFrame, lexicon: Lexicon, lookup: DataFrame
) -> DataFrame:
    """Add the lookup `values` for each text's out-of-lexicon words. No-op if `lookup` is empty."""
    if lookup.isEmpty():
        return texts

    def find_lexicon_misses(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words = split_on_whitespace(batch["text"])
            tokens, _, counts = lexicon.look_up(words)
            row_ids = np.repeat(batch["row"].to_numpy(), np.diff(words.bounds) + 1)
            yield pa.record_batch(
                {"row": row_ids[counts == 0], "word": tokens[counts == 0]}
            )

    indexed = stored(texts.withColumn("row", F.monotonically_increasing_id()), "texts")
    lexicon_misses = indexed.mapInArrow(find_lexicon_misses, "row bigint, word bigint")
    by_row = salted_join(lexicon_misses, lookup, ["word"], "inner").groupBy("row")
    values = by_row.agg(F.collect_set(F.struct("word", "value")).alias("values"))
    return indexed.join(values, "row", "left").drop("row")


def _overlay_chunk_values(
    defaults: np.ndarray, tokens: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Look up each token in the batch's `values` column, falling back to `defaults`."""
    if "values" not in batch.column_names:
        return defaults
    words, values = (
        column.to_numpy() for column in batch["values"].flatten().flatten()
    )
    words, first_indices = np.unique(words, return_index=True)
    positions = pd.Index(words).get_indexer(tokens)
    return np.where(
        positions >= 0, np.append(values[first_indices], 0)[positions], defaults
    )


def _score_by_lexicon(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Compute partial scores from lexicon counts only, returning missing words in `unlisted`."""
    lexicon, classes = model.lexicon, model.classes
    # Emission probability is discounted word count / class count. Fold in the denominator here.
    log_weights = np.log10(model.transitions() / (model.bigrams.sum(axis=0) + DISCOUNT))

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words = split_on_whitespace(batch["text"])
            tokens, units, counts = lexicon.look_up(words)
            bounds = words.bounds + np.arange(len(words.bounds))
            class_ids = _overlay_chunk_values(classes[units], tokens, batch)
            log_probs = log_weights[np.roll(class_ids, 1), class_ids] + np.log10(
                np.maximum(counts - DISCOUNT, DISCOUNT)
            )
            miss_indices = np.flatnonzero(counts == 0)
            offsets = np.searchsorted(miss_indices, bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "n_known": np.diff(bounds - offsets),
                    "base": np.add.reduceat(np.log10(counts + 1), bounds[:-1]),
                    "score": np.add.reduceat(log_probs, bounds[:-1]),
                    "unlisted": pa.ListArray.from_arrays(offsets, tokens[miss_indices]),
                }
            )

    score_fields = "n_tokens bigint, n_known bigint, base double, score double"
    enriched = _join_unlisted_values(texts, lexicon, model.more_classes)
    return enriched.mapInArrow(
        score_batches, f"doc_id bigint, {score_fields}, unlisted array<bigint>"
    )
