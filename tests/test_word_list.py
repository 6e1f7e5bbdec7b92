"""Tests for headline tokenization in the word list classifier."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crestcast.classifiers import word_list

HEADLINES = st.lists(st.none() | st.text() | st.text("aZ@[`{ \t1éİ"), max_size=6)


@given(HEADLINES, st.integers(0, 2), st.sampled_from([pa.string(), pa.large_string()]))
@settings(deadline=None, max_examples=300, database=None)
def test_tokenizer_extracts_lowercased_runs_of_ascii_letters(
    headlines, offset, arrow_type
):
    actual = word_list._tokenize_headlines(
        pa.array(headlines, arrow_type)[offset:]
    ).to_pylist()
    matches = (
        re.findall("[A-Za-z]+", headline or "") for headline in headlines[offset:]
    )
    assert [[*filter(None, tokens)] for tokens in actual] == [
        [*map(str.lower, words)] for words in matches
    ]
