"""Tests for spaced-seed matching against a brute-force scan of every item, document and offset."""

import itertools
import math
import random
import re

import numpy as np
import pytest

from crestcast.llm.decontamination import SEED_MASKS, drop_contaminated, find_overlaps
from crestcast.sources.tables import create_small_df
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


def needed(num_words):
    return max(8, math.ceil(0.75 * min(num_words, 16)))


def max_window_matches(text, item_text):
    doc_words, item_words = (
        np.array(re.findall("[a-z]+", s.lower())) for s in (text, item_text)
    )
    match_matrix = doc_words[:, None] == item_words
    offsets = range(1 - len(doc_words), len(item_words))
    return max(
        np.convolve(match_matrix.diagonal(offset), np.ones(16, int)).max()
        for offset in offsets
    )


def test_seed_masks_cover_every_qualifying_overlap():
    mask_offsets = [
        [i for i, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS
    ]
    for num_words in range(8, 17):
        for matched in map(
            set, itertools.combinations(range(num_words), needed(num_words))
        ):
            assert any(
                all(start + i in matched for i in offsets)
                for offsets in mask_offsets
                for start in matched
            )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 25, 0], ids=["broadcast", "shuffled"]
)
def test_overlaps_match_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(0)
    items = [
        (item_id, random_text(item_id, num_words))
        for item_id, num_words in enumerate([7, 8, 10, 13, 16, 40])
    ]
    rows = []
    for doc_id in range(240):
        edit_rate = rng.choice([0, 0.1, 0.25, 0.4])
        edited_words = [
            w if rng.random() >= edit_rate else "x"
            for w in rng.choice(items)[1].split()
        ]
        padding = [
            random_text(100 + 2 * doc_id + side, rng.choice([0, 3, 20]))
            for side in (0, 1)
        ]
        rows.append(
            (doc_id, f"{padding[0]} {', '.join(edited_words).upper()}! {padding[1]}")
        )
    expected = [
        (doc_id, item_id, match_count)
        for (doc_id, text), (item_id, item_text) in itertools.product(rows, items)
        if (match_count := max_window_matches(text, item_text))
        >= needed(len(item_text.split()))
    ]
    assert 80 < len(expected) < 180
    input_dfs = documents(spark, rows + edge_case_rows()), benchmark(
        spark, [*items, items[5], (9, None)]
    )
    overlaps_df = find_overlaps(*input_dfs, max_broadcast_bytes)
    assert_same_rows(overlaps_df.select("doc_id", "item_id", "equal_words"), expected)


def test_overlaps_report_offsets_and_do_not_span_documents(spark):
    words = random_text(1, 20).split()
    rows = [(1, " ".join(words[:10])), (2, " ".join(words[10:]))]
    rows += [(3, f"{random_text(2, 90_000)} {random_text(1, 20)}")]
    overlaps_df = find_overlaps(
        documents(spark, rows).coalesce(1), benchmark(spark, [(7, random_text(1, 20))])
    )
    assert_same_rows(overlaps_df, [(3, 7, 16, 90_000, 90_020)])


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    item_text = random_text(1, 20)
    clean_rows = [(1, random_text(2, 20)), *edge_case_rows()]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, item_text),
            (None, item_text),
            (2, item_text),
            (2, item_text),
        ],
    )
    filtered_df = drop_contaminated(docs_df, benchmark(spark, [(None, item_text)]))
    assert_same_rows(filtered_df, documents(spark, clean_rows))
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == docs_df.count()
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, [(1, item_text)])
    ).isEmpty()
