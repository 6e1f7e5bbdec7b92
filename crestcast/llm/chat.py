"""Format conversations of typed content parts as training text with a loss mask.

Turns are shuffled once and streamed through the visitor in order. Long conversations are split
into segments, so no task or row has to hold one in full.
"""

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crestcast.llm.batches import Batches, iter_rows, rows_to_batches
from crestcast.llm.chat_parts import (
    Flattener,
    TokenCosts,
    part_of,
    parse_turns,
    unescape,
)
from crestcast.llm.corpus import text_or_empty

SEGMENT_CHARS = 1 << 18
SECTION_TURNS = 4096

_SEGMENT_SCHEMA = """
    section bigint, segment int, text string, n_turns bigint, n_tokens bigint,
    loss_spans array<struct<start: int, end: int>>,
    attachments array<struct<kind: string, uri: string, position: int, tokens: bigint>>
"""
_DIGEST_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_tokens bigint, n_attachments bigint
"""


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap each turn's `text` in a single text part, treating null as an empty string."""
    parts = F.array(F.struct(F.lit("text").alias("type"), text_or_empty()))
    return turns.select("conv_id", "turn", "role", parts.alias("parts"))


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts = TokenCosts(),
    segment_chars: int = SEGMENT_CHARS,
    section_turns: int | None = SECTION_TURNS,
) -> DataFrame:
    """Flatten rows of `conv_id`, `turn`, `role` and `parts` into chat-template text.

    A part is a struct with a `type` (text, image, audio or document) and the relevant fields among
    `text`, `uri`, `width`, `height`, `seconds` and `pages`. Each output row has the formatted
    `text`, the `loss_spans` of assistant text as code point offsets, the `attachments` in
    placeholder order, and `n_tokens`, which includes the full token cost of each attachment.

    Most conversations produce one row. Each range of `section_turns` turn numbers is a `section`
    that may run in a separate task. A new `segment` starts after the turn that reaches
    `segment_chars`.

    Rows with duplicate turn numbers are all kept, ordered by role and content, and null turns sort
    last. A null role becomes an empty string, null parts are skipped, and rows with a null id form
    one conversation.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_SEGMENT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def iter_segments(batches: Batches) -> Iterator[tuple]:
        for key, rows in itertools.groupby(
            iter_rows(batches), itemgetter("conv_id", "section")
        ):
            for segment, first_row in enumerate(rows):
                visitor = Flattener(costs)
                for row in itertools.chain([first_row], rows):
                    parts = map(part_of, filter(None, row["parts"] or ()))
                    visitor.visit_turn(row["role"] or "", parts)
                    if visitor.length >= segment_chars:
                        break
                counts = (visitor.n_turns, visitor.n_tokens)
                yield *key, segment, visitor.text, *counts, visitor.loss_spans, visitor.attachments

    section = F.expr(f"turn div {section_turns}" if section_turns else "0L").alias(
        "section"
    )
    sectioned = turns.select("conv_id", "turn", "role", "parts", section)
    shuffled = sectioned.repartition("conv_id", "section")
    ordered = shuffled.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "parts"
    )
    return ordered.mapInArrow(
        lambda batches: rows_to_batches(iter_segments(batches), arrow_schema), schema
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute digests of each formatted conversation for validation against the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Hashing is order-dependent, so all
    segments of a conversation are streamed through one task.
    """
    sort_keys = ("conv_id", F.asc_nulls_last("section"), "segment")
    return _compute_digests(
        formatted.repartition("conv_id").sortWithinPartitions(*sort_keys)
    )


def round_trip_digests(turns: DataFrame, costs: TokenCosts = TokenCosts()) -> DataFrame:
    """Format the turns by section and run `digest_conversations` on the result."""
    return digest_conversations(format_conversations(turns, costs))


def _compute_digests(ordered: DataFrame) -> DataFrame:
    schema = StructType(
        [ordered.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Batches) -> Iterator[tuple]:
        for conv_id, segments in itertools.groupby(
            iter_rows(batches), itemgetter("conv_id")
        ):
            yield conv_id, *_digest_segments(segments)

    return ordered.mapInArrow(
        lambda batches: rows_to_batches(iter_digests(batches), arrow_schema), schema
    )


def _digest_segments(segments: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_tokens = n_attachments = 0
    for segment in segments:
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars += len(segment["text"])
        n_tokens += segment["n_tokens"]
        n_attachments += len(segment["attachments"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_tokens,
        n_attachments,
    )
