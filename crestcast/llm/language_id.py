"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training is a single pass with partial aggregation in each task. The model is a matrix of languages
by hash buckets, so its size does not depend on the corpus size. It is broadcast, and scoring
requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestcast.llm.batches import Batches, rebatch_by_text_size, text_slices
from crestcast.llm.corpus import text_or_empty

UNDETERMINED = "und"
LETTER = r"\pL"
LONGEST_NGRAM = 4
MAX_LANGUAGES = 4096

# Cap the matrix at 64 MB: with more than 32 languages, each gets fewer buckets.
_BUCKET_BITS, _MATRIX_BITS = 18, 23
_POSITIONS_PER_BATCH = 1 << 17
_PADDING = " " * (LONGEST_NGRAM - 1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: Broadcast

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language `lang_pred`, its posterior `score` and `fit`.

        The score only compares the trained languages, so it is near 1 even for text in an unknown
        language. The fit is the mean log likelihood ratio per n-gram of the predicted language
        against a uniform distribution. It is negative for scripts rarely seen in training.

        Text that is null or has no letters gets `und` with score and fit 0, as does all text if the
        model has no languages. Ties go to the language that sorts first.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        @F.arrow_udf("lang_pred string, score double, fit double")
        def identify(texts: pa.Array) -> pa.Array:
            label_idx, (score, fit) = np.full(
                len(texts), len(self.languages)
            ), np.zeros((2, len(texts)))
            for chunk in text_slices(texts) if self.languages else ():
                has_letters = pc.match_substring_regex(texts[chunk], LETTER).fill_null(
                    False
                )
                if has_letters.true_count:
                    rows = chunk.start + np.flatnonzero(has_letters)
                    posteriors, fit[rows] = self._judge(
                        texts[chunk].filter(has_letters)
                    )
                    label_idx[rows], score[rows] = posteriors.argmax(
                        axis=0
                    ), posteriors.max(axis=0)
            predictions = {
                "lang_pred": labels.take(label_idx),
                "score": score,
                "fit": fit,
            }
            return pa.record_batch(predictions).to_struct_array()

        return identify(text)

    def _judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Compute posteriors (languages by texts) and each text's fit from sparse n-gram counts."""
        matrix = self.log_probabilities.value
        log_likelihoods = np.zeros((len(matrix), len(texts)))
        ngram_totals = np.zeros(len(texts))
        for rows, sizes, buckets in _iter_ngrams(texts, matrix.shape[1]):
            starts = sizes.cumsum() - sizes
            log_likelihoods[:, rows] += [
                np.add.reduceat(log_probs.take(buckets), starts) for log_probs in matrix
            ]
            ngram_totals[rows] += sizes
        log_joint = log_likelihoods + self.log_priors[:, None]
        odds = np.exp(log_joint - log_joint.max(axis=0))
        best_log_likelihood = log_likelihoods[
            log_joint.argmax(axis=0), np.arange(len(texts))
        ]
        return odds / odds.sum(axis=0), best_log_likelihood / ngram_totals + np.log(
            matrix.shape[1]
        )


def train_language_model(
    labelled_df: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model by counting the n-grams of each full `text`, grouped by `lang`.

    Rows with a null in either column are skipped, and duplicate rows count each time. Case, digits
    and ASCII punctuation are ignored. `smoothing` is added to the count of every bucket.
    """
    training_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    languages_df = labelled_df.select(F.col("lang").cast("string")).dropna().distinct()
    languages = sorted(row.lang for row in languages_df.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    num_buckets = 1 << min(
        _BUCKET_BITS, _MATRIX_BITS - (len(languages) - 1).bit_length()
    )
    # An extra column after the buckets holds each language's document count.
    shape = (len(languages), num_buckets + 1)

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64).ravel()
        labels = pa.array(languages, pa.string())
        for chunk in rebatch_by_text_size(batches):
            offsets = (
                pc.index_in(chunk["lang"], labels).to_numpy().astype(np.intp) * shape[1]
            )
            np.add.at(counts, offsets + num_buckets, 1)
            for rows, sizes, buckets in _iter_ngrams(chunk["text"], num_buckets):
                np.add.at(counts, np.repeat(offsets[rows], sizes) + buckets, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    partial_counts = training_df.mapInArrow(count_ngrams, "cell bigint, count bigint")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    trained_idx = np.flatnonzero(counts[:, -1])
    doc_counts = counts[trained_idx, -1]
    ngram_counts = counts[trained_idx, :-1]
    log_probs = (
        np.log(ngram_counts + smoothing)
        - np.log(ngram_counts.sum(axis=1) + smoothing * num_buckets)[:, None]
    )
    # N-grams unseen in every language would otherwise favour the one with the least training text.
    log_probs[:, ~ngram_counts.any(axis=0)] = log_probs.min(initial=0)
    return LanguageModel(
        tuple(languages[i] for i in trained_idx),
        np.log(doc_counts / doc_counts.sum()),
        labelled_df.sparkSession.sparkContext.broadcast(log_probs),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including null or duplicate ids."""
    predictions = docs.select("doc_id", model.predict(text_or_empty()).alias("found"))
    return predictions.select("doc_id", "found.lang_pred", "found.score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a score of at least `min_score` and a positive fit, preserving all columns.

    Rows whose text is null or has no letters are always dropped. If the model has no languages, no
    other rows are. Filtering depends only on the text, even for duplicate rows or null ids.
    """
    text = F.col("text").cast("string")
    if not model.languages:
        return docs.filter(text.rlike(LETTER))
    prediction = model.predict(text)
    return docs.filter((prediction.score >= min_score) & (prediction.fit > 0))


def _iter_ngrams(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashed n-grams in sparse chunks of (text indices, n-grams per text, bucket ids).

    Texts are padded with spaces so that no n-gram spans two texts.
    """
    normalized = (
        text.lower().encode().translate(_LETTERS_ONLY) for text in texts.to_pylist()
    )
    padded = [b" ".join(text.split()).decode() + _PADDING for text in normalized]
    joined = "".join([_PADDING, *padded])
    bounds = np.cumsum([0, *map(len, padded)])
    for start in range(0, bounds[-1], _POSITIONS_PER_BATCH):
        end = min(start + _POSITIONS_PER_BATCH, bounds[-1])
        code_points = np.frombuffer(
            joined[start : end + len(_PADDING)].encode("utf-32-le"), np.uint32
        )
        sizes = np.diff(bounds.clip(start, end))
        hashes = np.ones(end - start, np.uint32)
        rows = np.flatnonzero(sizes)
        for lag in range(LONGEST_NGRAM):
            hashes ^= code_points[len(_PADDING) - lag : len(code_points) - lag]
            hashes *= np.uint32(0x9E3779B1)
            yield rows, sizes[rows], (hashes >> (33 - num_buckets.bit_length())).astype(
                np.intp
            )
