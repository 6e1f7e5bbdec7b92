"""The helpers that run inside tasks."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crestcast.llm.batches import text_slices, rebatch_by_key
from crestcast.llm.words import split_on_whitespace, split_on_punctuation


def decode_words(words):
    each = [
        bytes(words.data[a:b]) for a, b in zip(words.starts, words.ends, strict=True)
    ]
    return [each[a:b] for a, b in itertools.pairwise(words.bounds)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAÉ\0 \n\x0b\x1c\xa0", max_size=30), min_size=2))
def test_words_are_the_runs_between_ascii_white_space(texts):
    words = split_on_whitespace(pa.array(texts, pa.string())[1:])
    assert decode_words(words) == [
        (text or "").encode().lower().split() for text in texts[1:]
    ]


def test_a_hash_depends_on_every_byte_of_its_word_and_on_nothing_else():
    words = {
        "a" * at + odd + "a" * rest
        for at in range(80)
        for odd in "b\0"
        for rest in (0, 9)
    }
    first, second = (
        split_on_whitespace(pa.array([gap.join(words)])).hashes()
        for gap in (" ", "\n\n")
    )
    assert np.array_equal(first, second)
    assert len(set(first)) == len(words)


def test_case_and_punctuation_can_be_ignored():
    words = split_on_punctuation(pa.array(["“ÉTÉ”—it's\xa042!"]))
    assert decode_words(words) == [["été".encode(), b"it", b"s", b"42"]]


def test_slices_cover_all_texts_once():
    texts = pa.array(["abc", None, "x" * 50, "", "de"] * 3)
    assert [t for part in text_slices(texts, 8) for t in texts[part]] == list(texts)
    assert list(text_slices(texts[:0])) == []


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_no_group_is_parted(keys, size):
    batches = (
        pa.record_batch({"key": part}) for part in itertools.batched(sorted(keys), size)
    )
    found = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in found for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in found) == len(set(keys))
