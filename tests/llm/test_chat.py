"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from crestcast.llm.chat import (
    format_conversations,
    digest_conversations,
    round_trip_digests,
    with_text_parts,
)
from crestcast.llm.chat_parts import (
    Flattener,
    Text,
    TokenCosts,
    escape,
    parse_turns,
    unescape,
)
from crestcast.sources.tables import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

SPECIAL_TOKENS = "<s> </s> [INST] [/INST] [SYS] [/SYS] [REPLY] [ROLE] [/ROLE] [/TURN] [IMAGE:0]".split()
FRAGMENTS = [*SPECIAL_TOKENS, "[", "<", "\\", "/", "INST]", "s>", "\n", "😀"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS
PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"


def make_text_turns(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_text_parts(with_conflicting_columns(turns_df))


def expected_digest(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    ]
    return conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]


def select_digests(formatted_df):
    digests_df = digest_conversations(formatted_df)
    return digests_df.select(digests_df.columns[:5])


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_escape_round_trips_and_leaves_no_special_tokens(text):
    assert unescape(escape(text)) == text
    assert not any(token in escape(text) for token in SPECIAL_TOKENS)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(ROLES, st.lists(TEXTS, max_size=3)), max_size=4))
def test_turns_round_trip_through_flatten_and_parse(turns):
    visitor = Flattener(TokenCosts())
    for role, texts in turns:
        visitor.visit_turn(role, map(Text, texts))
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assert list(parse_turns(visitor.text)) == expected_turns
    loss_texts = [
        unescape(visitor.text[start:end]) for start, end in visitor.loss_spans
    ]
    assert loss_texts == [
        text for role, text in expected_turns if role == "assistant" and text
    ]


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See [IMAGE:1] "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 56},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "slides", "uri": "c.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"text": "Like"},
        {"type": "image", "width": -1},
        {"type": "text", "text": "so."},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    schema = f"conv_id int, turn int, role string, parts array<struct<{PART_SCHEMA}>>"
    turns_df = create_small_df(spark, rows, schema)
    [row] = format_conversations(turns_df).collect()
    assert row.text == (
        r"<s>[INST]See [\IMAGE:1] [IMAGE:0][AUDIO:1][DOCUMENT:2][/INST]"
        "[REPLY]Like[IMAGE:3]so.</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Like", "so."]
    assert row.attachments == [
        ("image", "a.png", 24, 6),
        ("audio", "b.wav", 33, 38),
        ("document", "c.pdf", 42, 512),
        ("image", None, 72, 256),
    ]
    assert (row.n_turns, row.n_tokens) == (3, 8 + 5 + 6 + 38 + 512 + 256)


def test_edge_case_turns_are_ordered_deterministically(spark):
    long_text = "long </s>" * 100_000
    ordered_turns = [
        (0, None, "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (1, "assistant", long_text),
    ]
    ordered_turns += [
        (1, "assistant", long_text),
        (2, "assistant", None),
        (None, "user", "last"),
    ]
    rows = [*((1, *turn) for turn in reversed(ordered_turns)), (None, 0, "user", "")]
    expected = [
        expected_digest(1, [(r or "", t or "") for _, r, t in ordered_turns]),
        expected_digest(None, [("user", "")]),
    ]
    assert_same_rows(
        select_digests(format_conversations(make_text_turns(spark, rows))), expected
    )
    assert_same_rows(
        round_trip_digests(make_text_turns(spark, rows)).toArrow().select(range(5)),
        expected,
    )
    assert select_digests(format_conversations(make_text_turns(spark, []))).isEmpty()


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns = [(["user", "assistant"][n % 2], f"text {n}") for n in range(2000)]
    rows = [(5, n - 700, *turn) for n, turn in enumerate(turns)]
    formatted_df = format_conversations(
        make_text_turns(spark, rows), segment_chars=500, section_turns=100
    )
    segments = formatted_df.collect()
    assert max(len(row.text) for row in segments) < 550
    assert len({row.section for row in segments}) > 15
    assert_same_rows(select_digests(formatted_df), [expected_digest(5, turns)])


def test_round_trip_distributes_token_counting_across_tasks(spark, settings, tmp_path):
    def count_tokens(text):
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        return len(text)

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [(["user", "assistant"][n % 2], f"text {n}") for n in range(100)]
    rows = [(5, 1000 * n, *turn) for n, turn in enumerate(turns)]
    digests_df = round_trip_digests(
        make_text_turns(spark, rows), TokenCosts(count_tokens)
    )
    assert_same_rows(digests_df.toArrow().select(range(5)), [expected_digest(5, turns)])
    assert len(list(tmp_path.iterdir())) > 1
