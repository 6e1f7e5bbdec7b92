"""Test byte-pair encoding (BPE) token counts against SentencePiece."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from crestcast.llm.token_counts import (
    DEFAULT_MODEL,
    BpeMerger,
    count_tokens,
    load_bpe_merger,
)
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_rows

FRAGMENTS = ["  ", " " * 17, *" ▁\n\r\ta-", "<s>", "</s>", "<0x41>", "the", "in"]


@pytest.fixture(scope="module")
def merger():
    return load_bpe_merger()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


@settings(deadline=None, max_examples=1000)
@given(text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_token_count_matches_sentencepiece(merger, library, text):
    assert merger.count(text, {}) == len(library.encode(text))


def test_merges_lowest_rank_first_and_breaks_ties_by_leftmost_pair():
    char_ranks = dict.fromkeys("abcd", 9)
    assert BpeMerger(char_ranks | {"bc": 0, "ab": 1, "cd": 2}).count_word("abcd") == 3
    assert BpeMerger(char_ranks | {"bc": 1, "ab": 1, "cd": 1}).count_word("abcd") == 2
    assert BpeMerger(char_ranks).count_word("a😀") == 5


def test_counts_all_bytes_and_tokens_in_every_row(spark, merger, library):
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    expected = [
        (doc_id, len(text.encode()), len(library.encode(text))) for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(documents(spark, edge_case_rows()), merger), expected)
    assert count_tokens(documents(spark, []), merger).isEmpty()
