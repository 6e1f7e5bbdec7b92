"""A lexicon-based classifier that sums the weights of a headline's words. No model is required."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestcast.classifiers.base import Classifier
from crestcast.functions.sentiment import sentiment_from_score
from crestcast.operators.joins import salted_join

MAX_BROADCAST_TERMS = 50_000

# Translation table that lowercases ASCII letters and maps every other byte to a space.
_LOWERCASE_LETTER_TABLE = bytes(
    byte if bytes([byte]).isalpha() else ord(" ") for byte in range(256)
).lower()


def word_list_classifier(
    terms_df: DataFrame, max_terms: int = MAX_BROADCAST_TERMS
) -> Classifier:
    """Build a fallback for a pretrained model from a table of unique lowercase `term` and `weight`.

    Words are maximal runs of ASCII letters, lowercased, and `net` is the sum of their weights.
    The label follows the sign of `net`, and the score is `(|net| + 1) / (|net| + 2)`.

    A lexicon of up to `max_terms` terms is serialized with the UDF. A larger one is joined to the
    words instead, with the same result. The join requires a batch DataFrame, which is what the
    streaming jobs pass in.
    """
    term_rows = terms_df.select("term", "weight").take(max_terms + 1)

    def classify(df: DataFrame) -> DataFrame:
        if len(term_rows) > max_terms:
            scored_df = _add_net_score_with_join(df, terms_df)
        else:
            scored_df = _add_net_score_with_arrow(df, dict(term_rows))
        net = F.col("net")
        score = (F.abs(net) + 1) / (F.abs(net) + 2)
        sentiment = F.struct(
            sentiment_from_score(net).alias("label"), score.alias("score")
        )
        has_headline = F.col("headline").isNotNull()
        return scored_df.select(
            *df.columns, F.when(has_headline, sentiment).alias("sentiment")
        )

    return classify


def _add_net_score_with_arrow(df: DataFrame, term_weights: dict[str, int]) -> DataFrame:
    """Add the `net` column without a shuffle.

    Arrow's string kernels are about four times as fast as `split` and `aggregate`, where Spark
    interprets the lambda once per word.
    """

    @F.arrow_udf("bigint")
    def compute_net_score(headlines: pa.Array) -> pa.Array:
        terms = pa.array(term_weights.keys(), headlines.type)
        weights = np.array([*term_weights.values(), 0], dtype=np.int64)
        words = _tokenize_headlines(headlines)
        term_indices = pc.index_in(words.flatten(), value_set=terms).fill_null(
            len(terms)
        )
        prefix_sums = np.concatenate([[0], np.cumsum(weights[term_indices.to_numpy()])])
        return pa.array(np.diff(prefix_sums[words.offsets.to_numpy()]))

    return df.withColumn("net", compute_net_score("headline"))


def _tokenize_headlines(headlines: pa.Array) -> pa.Array:
    """Split headlines into words using byte translation, which is much faster than a regex."""
    texts = headlines.fill_null("")
    _, offsets, data = texts.buffers()
    letters = pa.py_buffer(bytes(data or b"").translate(_LOWERCASE_LETTER_TABLE))
    clean = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, letters], 0, texts.offset
    )
    return pc.ascii_split_whitespace(clean)


def _add_net_score_with_join(df: DataFrame, terms_df: DataFrame) -> DataFrame:
    word = F.explode(F.regexp_extract_all("headline", F.lit("[A-Za-z]+"), 0))
    words = df.select("headline").distinct().select("headline", word.alias("word"))
    weighted = salted_join(
        words.withColumn("term", F.lower("word")), terms_df, ["term"], "inner"
    )
    net_scores = weighted.groupBy("headline").agg(F.sum("weight").alias("net"))
    return salted_join(df, net_scores, ["headline"], "left").fillna(0, ["net"])
