"""Byte-pair encoding (BPE) token counts using a heap and a linked list, without emitting token ids.

No shuffle is needed. Pieces never cross word boundaries, so a text's token count is the sum over
its words, and each worker caches the per-word counts.
"""

import heapq
import os
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crestcast.llm.batches import text_slices
from crestcast.llm.corpus import text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_PIECES = 1 << 20

# SentencePiece encodes spaces as this character and treats it as a space in the input.
_SPACE_SYMBOL = "▁"
_WORD_WITH_SPACES_RE = re.compile(" +[^ ]*")
_REMEMBERED_WORDS = 1_300_000
_REMEMBERED_LENGTH = 40


@dataclass(frozen=True)
class BpeMerger:
    """BPE token counter. The pair that forms the lowest-ranked piece is merged first."""

    ranks: dict[str, int]

    def count(self, text: str, cache: dict[str, int]) -> int:
        """Count the tokens in a text, reading and updating the per-word counts in `cache`."""
        words = (
            _WORD_WITH_SPACES_RE.findall(" " + text.replace(_SPACE_SYMBOL, " "))
            if text
            else ()
        )
        return sum([cache.get(word) or self._remember(word, cache) for word in words])

    def count_word(self, word: str) -> int:
        """Count tokens as initial symbols minus merges. Unknown characters use byte fallback."""
        get_rank, length = self.ranks.get, len(word)
        # Symbols are indexed by start position. `next_pos` is 0 for a symbol removed by a merge.
        prev_pos = list(range(-1, length))
        next_pos = [*range(1, length + 1), 0]
        heap = [
            (rank, i, i + 2)
            for i in range(length - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        num_merges = 0
        while heap:
            _, start, end = heapq.heappop(heap)
            right = next_pos[start]
            if not right or next_pos[right] != end:
                continue
            next_pos[start], next_pos[right], prev_pos[end] = end, 0, start
            num_merges += 1
            if start and (rank := get_rank(word[prev_pos[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_pos[start], end))
            if (
                end < length
                and (rank := get_rank(word[start : next_pos[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, next_pos[end]))
        extra_byte_tokens = [
            len(char.encode()) - 1 for char in word if char not in self.ranks
        ]
        return length + sum(extra_byte_tokens) - num_merges

    def _remember(self, word: str, cache: dict[str, int]) -> int:
        num_tokens = self.count_word(word)
        if len(cache) >= _REMEMBERED_WORDS:
            cache.clear()
        if len(word) <= _REMEMBERED_LENGTH:
            cache[word] = num_tokens
        return num_tokens


def load_bpe_merger(model_path: str | None = None) -> BpeMerger:
    """Load a SentencePiece BPE model's ranks, by default `piece_bpe_32k.model` in `TOKENIZER_DIR`.

    Only the driver reads the file. The model must use byte fallback and must not normalise text.
    It is rejected if SentencePiece and the merger disagree on the token count of a sample text.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    if model.vocab_size() > MAX_PIECES:
        raise ValueError(f"{path} has more than {MAX_PIECES} pieces")
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_SYMBOL, " "): model.get_score(
            piece_id
        )
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in reserved_checks)
    }
    score_to_rank = {
        score: rank
        for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
    }
    merger = BpeMerger({piece: score_to_rank[score] for piece, score in scores.items()})
    sample_text = "  <s>\tﬁ \U0010fffd" + "".join(scores) + "  "
    has_cross_word_piece = any(" " in piece.lstrip(" ") for piece in scores)
    if has_cross_word_piece or merger.count(sample_text, {}) != len(
        model.encode(sample_text)
    ):
        raise ValueError(f"{path} is not a plain BPE model with byte fallback")
    return merger


def make_token_counter(spark: SparkSession, merger: BpeMerger) -> Callable[[str], int]:
    """Return a function that counts a text's tokens on the executors."""
    # Workers reuse their copy of a broadcast value, so the cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((merger.ranks, {}))

    def count_text_tokens(text: str) -> int:
        ranks, cache = broadcast_state.value
        return BpeMerger(ranks).count(text, cache)

    return count_text_tokens


def count_tokens(docs: DataFrame, merger: BpeMerger) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, including null or duplicate ids.

    Null text is treated as empty and has no tokens. Text is not truncated, no BOS or EOS token is
    added, and strings such as `<s>` are treated as plain text. Equal-rank pairs merge leftmost first.
    """
    token_counter = make_token_counter(docs.sparkSession, merger)

    @F.arrow_udf("bigint")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        text_iter = (
            text for chunk in text_slices(texts) for text in texts[chunk].to_pylist()
        )
        return pa.array([token_counter(text) for text in text_iter], pa.int64())

    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        token_count_udf(text_or_empty()).alias("n_tokens"),
    )
