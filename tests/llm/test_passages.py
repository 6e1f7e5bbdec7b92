"""Tests for repeated passage detection, using naive dynamic programming and injected duplicates."""

import itertools
import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestcast.llm import chaining, partners, passages
from crestcast.llm.partners import find_first_partners
from crestcast.llm.passages import find_repeated_passages, remove_passages
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, to_sorted_rows

WORDS = st.lists(st.integers(0, 2), max_size=12)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def filler(prefix, num_words):
    """Return filler text whose words are unique to the given prefix."""
    return " ".join(f"{prefix}-{i}" for i in range(num_words))


def make_doc_with_passage(doc_id, passage, words_before=30, words_after=30):
    return (
        doc_id,
        f"{filler(f'a{doc_id}', words_before)} {passage} {filler(f'z{doc_id}', words_after)}",
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.integers(0, 300), st.integers(1, 30)))
)
def test_chain_scores_match_naive_dynamic_programming(raw_matches):
    matches = sorted(chaining.Match(*match) for match in raw_matches)
    best_scores = []
    for start, source_start, length in matches:
        gaps = [(start - x - size, source_start - y - size) for x, y, size in matches]
        predecessors = zip(best_scores, gaps, strict=False)
        candidate_scores = [
            score - chaining.GAP_COST * sum(gap)
            for score, gap in predecessors
            if min(gap) >= 0
        ]
        best_scores.append(length + max([0, *candidate_scores]))
    assert [score for score, _ in chaining.score_chains(matches)] == pytest.approx(
        best_scores
    )
    assert (
        sorted(match for chain in chaining.chains(matches) for match in chain)
        == matches
    )


@settings(deadline=None, max_examples=500)
@given(WORDS, WORDS, st.integers(0, 8))
def test_edit_distance_is_exact_up_to_limit(left, right, limit):
    distance = levenshtein(left, right)
    assert chaining.edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 12), st.booleans()), max_size=8
    )
)
def test_cover_remaining_words_adds_fewest_matches(raw_matches):
    def get_covered_positions(spans):
        return {
            pos for start, _, length in spans for pos in range(start, start + length)
        }

    matches = sorted(
        chaining.Match(start, 0, length) for start, length, _ in raw_matches
    )
    selected = [
        chaining.Match(start, 0, length)
        for start, length, is_selected in raw_matches
        if is_selected
    ]
    added = list(chaining.cover_remaining_words(selected, matches))
    assert get_covered_positions(selected + added) == get_covered_positions(matches)
    for subset in itertools.combinations(matches, len(added) - 1) if added else ():
        assert get_covered_positions([*selected, *subset]) != get_covered_positions(
            matches
        )


def test_find_first_partners_returns_earliest_aligned_context():
    rng = np.random.default_rng(0)
    spec = chaining.PassageSpec()
    templates = rng.integers(1, 30, (5, 2, 150))
    contexts = []
    for edit_rate, template in zip(
        rng.uniform(0.05, 0.3, 40), itertools.cycle(templates)
    ):
        edited = np.where(
            rng.random((2, 150)) < edit_rate, rng.integers(1, 99, (2, 150)), template
        )
        before, after = (side[rng.random(150) > 0.03][: spec.reach] for side in edited)
        contexts.append(
            [*before[::-1].tolist(), *[0] * spec.seed_words, *after.tolist()]
        )
    seed_chain = [chaining.Match(spec.reach, spec.reach, spec.seed_words)]
    expected = [
        next(
            (
                n
                for n in range(row_idx)
                if chaining.align(words, contexts[n], seed_chain, spec)
            ),
            -1,
        )
        for row_idx, words in enumerate(contexts)
    ]
    partner_indices = find_first_partners(
        np.zeros(40, np.int64), np.arange(40), np.uint32(contexts), spec
    )
    assert len(set(expected)) > 3
    assert partner_indices.tolist() == expected


def get_zero_seed_contexts(texts, spec):
    """Return the text index and context window for each occurrence of the all-zero seed."""
    occurrences = []
    for text_idx, words in enumerate(texts):
        padded = np.pad(words, spec.reach, constant_values=10**9 + text_idx)
        starts = (
            pos
            for pos in range(len(words))
            if words[pos : pos + spec.seed_words] == [0] * 4
        )
        occurrences += [
            (text_idx, padded[pos : pos + 2 * spec.reach + spec.seed_words])
            for pos in starts
        ]
    ids, contexts = zip(*occurrences, strict=True)
    return np.array(ids), np.uint32(contexts)


@pytest.mark.parametrize(
    "run", [4, 30], ids=["a common phrase", "a word said again and again"]
)
def test_short_overlaps_do_not_trigger_pairwise_alignment(monkeypatch, run):
    rng = np.random.default_rng(0)
    spec = chaining.PassageSpec()
    batch_sizes = []
    # Synthetic texts that all share the seed, plus three words far away from it.
    texts = [
        [0] * run + rng.integers(9, 10**8, 55).tolist() + [1, 2, 3] for _ in range(40)
    ]
    ids, contexts = get_zero_seed_contexts(
        [*texts, [*texts[7][:40], 8, *texts[7][41:]]], spec
    )
    original_align = partners._give_passages

    def align_spy(query_contexts, source_contexts, spec):
        batch_sizes.append(len(query_contexts))
        return original_align(query_contexts, source_contexts, spec)

    monkeypatch.setattr(partners, "_give_passages", align_spy)
    partner_indices = find_first_partners(np.zeros_like(ids), ids, contexts, spec)
    assert (
        np.where(partner_indices < 0, -1, ids[partner_indices]).tolist()
        == np.where(ids == 40, 7, -1).tolist()
    )
    assert sum(batch_sizes) < len(ids)


@pytest.mark.parametrize("seed", range(4))
def test_first_partners_match_brute_force_on_repetitive_text(seed):
    rng = np.random.default_rng(seed)
    spec = chaining.PassageSpec()
    # Each synthetic text consists of four runs of repeated words.
    texts = [
        np.repeat(rng.integers(0, 5, 4), rng.integers(2, 36, 4)).tolist()
        for _ in range(24)
    ]
    duplicates = [[0] * 10 + [9] * 45] * 2
    ids, contexts = get_zero_seed_contexts(
        [*texts[:12], [0] * 80, *duplicates, *texts[12:]], spec
    )
    query_idx, source_idx = np.nonzero(ids[:, None] > ids)
    is_aligned = np.zeros((len(ids), len(ids)), bool)
    is_aligned[query_idx, source_idx] = partners._give_passages(
        contexts[query_idx], contexts[source_idx], spec
    )
    expected = np.where(is_aligned.any(axis=1), is_aligned.argmax(axis=1), -1)
    assert len(set(ids[expected[expected >= 0]])) > 1
    assert (
        find_first_partners(np.zeros_like(ids), ids, contexts, spec).tolist()
        == expected.tolist()
    )


def test_exact_duplicate_passages_are_located_and_removed(spark):
    passage = random_text(1, 50)
    too_short = random_text(2, 49)
    rows = [
        make_doc_with_passage(1, passage),
        make_doc_with_passage(2, passage.upper(), 0),
        make_doc_with_passage(3, passage, 80_000, 0),
    ]
    rows += [
        rows[1],
        make_doc_with_passage(4, too_short),
        make_doc_with_passage(5, too_short),
        (None, passage),
        *edge_case_rows(),
    ]
    rows += [make_doc_with_passage(6, f"{random_text(3, 60)} {random_text(3, 60)}")]
    docs_df = documents(spark, rows)
    passages_df = find_repeated_passages(docs_df)
    assert_same_rows(
        passages_df, [(2, 1, 0, 50, 30, 80, 0, 1), (3, 1, 80_000, 80_050, 30, 80, 0, 1)]
    )
    deduplicated_texts = {2: f" {filler('z2', 30)}", 3: f"{filler('a3', 80_000)} "}
    expected = [(doc_id, deduplicated_texts.get(doc_id, text)) for doc_id, text in rows]
    assert_same_rows(remove_passages(docs_df, passages_df), documents(spark, expected))


def test_edited_passages_are_aligned(spark):
    rng, rows = random.Random(0), []
    for n in range(0, 100, 2):
        words = random_text(n, 150).split()
        for pos in sorted(rng.sample(range(10, 140), 8), reverse=True):
            words[pos : pos + 1] = rng.choice([[], ["x"], ["x", words[pos]]])
        rows += [
            make_doc_with_passage(n, random_text(n, 150)),
            make_doc_with_passage(n + 1, " ".join(words)),
        ]
    passage_rows = to_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert {row[:2] for row in passage_rows} == {(n + 1, n) for n in range(0, 100, 2)}
    for (
        doc_id,
        source_id,
        start,
        end,
        source_start,
        source_end,
        edits,
        _,
    ) in passage_rows:
        doc_words = rows[doc_id][1].split()
        source_words = rows[source_id][1].split()
        assert (start, len(doc_words) - end, source_start, source_end) == (
            30,
            30,
            30,
            180,
        )
        assert edits == levenshtein(
            doc_words[start:end], source_words[source_start:source_end]
        )


def test_short_passages_are_detected_down_to_minimum_identity(spark):
    rng, pairs = random.Random(0), []
    # Synthetic edits are randomly placed, evenly spaced or contiguous.
    for size, words_per_edit in itertools.product(range(50, 71), (5, 7, 10)):
        edits = size // words_per_edit
        edit_patterns = [
            rng.sample(range(3, size - 3), edits),
            range(3, size - 3, 4)[:edits],
        ]
        edit_patterns += [range(5, size - 3, 6)[:edits], range(20, 20 + edits)]
        for edit_positions in edit_patterns:
            words = random_text(len(pairs), size).split()
            pairs.append(
                (
                    words,
                    [
                        "x" if pos in edit_positions else word
                        for pos, word in enumerate(words)
                    ],
                )
            )
        words = random_text(len(pairs), size).split()
        source = words.copy()
        for pos in sorted(edit_patterns[0], reverse=True):
            source[pos : pos + 1] = rng.choice([[], ["x"], ["x", words[pos]]])
        pairs.append((source, words))
    rows = [
        make_doc_with_passage(n, " ".join(text))
        for n, text in enumerate(itertools.chain(*pairs))
    ]
    passage_rows = to_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert {row[:2] for row in passage_rows} == {
        (n + 1, n) for n in range(0, len(rows), 2)
    }
    for (
        doc_id,
        source_id,
        start,
        end,
        source_start,
        source_end,
        edits,
        _,
    ) in passage_rows:
        doc_words = rows[doc_id][1].split()
        source_words = rows[source_id][1].split()
        assert (
            levenshtein(doc_words[start:end], source_words[source_start:source_end])
            == edits
        )
        assert end - start >= max(50, 5 * edits)


def test_earlier_partial_matches_do_not_mask_passage(spark):
    words = random_text(1, 59).split()
    fragments = [
        make_doc_with_passage(1, " ".join(words[:45])),
        make_doc_with_passage(2, " ".join(words[-45:])),
    ]
    docs_df = documents(
        spark,
        [
            *fragments,
            make_doc_with_passage(3, random_text(1, 59)),
            make_doc_with_passage(4, random_text(1, 59)),
        ],
    )
    assert_same_rows(find_repeated_passages(docs_df), [(4, 3, 30, 89, 30, 89, 0, 1)])


@pytest.mark.parametrize("options", [{}, {"block_rows": 1}], ids=["whole", "in blocks"])
def test_partial_matches_do_not_mask_short_or_edited_passages(spark, options):
    rows, expected = [], []
    for n, (size, edits) in enumerate(itertools.product(range(50, 59), (0, 0, 0, 1))):
        words, base_id = random_text(n, size).split(), 4 * n
        # Substitute a placeholder word to simulate an edit.
        copied_words = [*words[:25], "x" if edits else words[25], *words[26:]]
        texts = (words[:45], words[-45:], words, copied_words)
        rows += [
            make_doc_with_passage(doc_id, " ".join(text))
            for doc_id, text in enumerate(texts, base_id)
        ]
        span = (30, 30 + size)
        expected.append(
            (base_id + 3, base_id + 2, *span, *span, edits, 1 - edits / size)
        )
    assert_same_rows(
        find_repeated_passages(documents(spark, rows), **options), expected
    )


def test_line_repeated_more_often_than_in_source_is_fully_covered(spark):
    rows, expected = [], set()
    for n, (size, repeats) in enumerate(
        itertools.product((5, 7, 12), (13, 14, 16, 20, 25))
    ):
        line = filler(f"line{n}", size) + "\n"
        rows += [
            make_doc_with_passage(2 * n, line * 12),
            make_doc_with_passage(2 * n + 1, line * repeats),
        ]
        expected |= {(2 * n + 1, 30 + pos) for pos in range(size * repeats)}
    passage_rows = to_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert {
        (row[0], pos) for row in passage_rows for pos in range(*row[2:4])
    } == expected


def test_output_size_is_linear_for_duplicates_and_periodic_text(spark):
    rows = [make_doc_with_passage(n, random_text(1, 60), 5, 5) for n in range(1000)]
    rows += [(-2, "la " * 5000), (-1, "la " * 5000)]
    passage_rows = to_sorted_rows(find_repeated_passages(documents(spark, rows)))
    assert [row[:4] for row in passage_rows if row[0] > 0] == [
        (n, 0, 5, 65) for n in range(1, 1000)
    ]
    covered = [pos for row in passage_rows if row[0] == -1 for pos in range(*row[2:4])]
    assert set(covered) == set(range(5000))
    assert len(covered) < 3 * 5000


def test_repeated_word_yields_one_match_per_seed_occurrence(spark, monkeypatch):
    stored_dfs, original_stored = [], passages.stored

    def stored_spy(df, label):
        stored_dfs.append((label, original_stored(df, label)))
        return stored_dfs[-1][1]

    monkeypatch.setattr(passages, "stored", stored_spy)
    # The synthetic texts share a single seed, which occurs 57 times in each.
    docs_df = documents(
        spark, [make_doc_with_passage(n, "la " * 60) for n in range(20)]
    )
    passage_rows = to_sorted_rows(find_repeated_passages(docs_df, block_rows=20))
    covered = {(*row[:2], pos) for row in passage_rows for pos in range(*row[2:4])}
    assert covered == {(n, 0, pos) for n in range(1, 20) for pos in range(30, 90)}
    assert (
        sum(df.count() for label, df in stored_dfs if label == "seed-matches")
        == 19 * 57
    )


def test_splitting_hot_seed_across_tasks_preserves_results(spark, monkeypatch):
    # Each synthetic text consists of two runs of repeated words.
    texts = ("la " * (25 + 7 * n % 30) + "di " * (20 + 11 * n % 30) for n in range(16))
    docs_df = documents(
        spark, [make_doc_with_passage(n, text) for n, text in enumerate(texts)]
    )
    baseline_rows = to_sorted_rows(find_repeated_passages(docs_df))
    monkeypatch.setattr(passages, "_ASKING_AT_ONCE", 100)
    assert len(baseline_rows) >= 15
    assert_same_rows(find_repeated_passages(docs_df), baseline_rows)


@pytest.mark.parametrize("options", [{}, {"block_rows": 4}], ids=["whole", "in blocks"])
def test_context_shuffle_per_wave_is_bounded_by_input_size(spark, monkeypatch, options):
    rng = random.Random(0)
    shuffle_sizes = []
    original_repartition = type(spark.range(0)).repartition
    # Each synthetic text is a different permutation of the same short phrases.
    phrases = [filler(f"a-long-word-of-phrase-{i}", 4) for i in range(200)]
    rows = [(n, " ".join(rng.sample(phrases, len(phrases)))) for n in range(5)]
    words = random_text(1, 60).split()
    rows += [
        make_doc_with_passage(8, " ".join(words)),
        make_doc_with_passage(9, " ".join([*words[:30], "x", *words[31:]])),
    ]

    def repartition_spy(df, *args):
        if "tile" in df.columns:
            shuffle_sizes.append(df.selectExpr("sum(length(words))").first()[0])
        return original_repartition(df, *args)

    monkeypatch.setattr(type(spark.range(0)), "repartition", repartition_spy)
    monkeypatch.setattr(passages, "_MIN_WAVE_BYTES", 1, raising=False)
    passages_df = find_repeated_passages(documents(spark, rows), **options)
    assert_same_rows(passages_df, [(9, 8, 30, 90, 30, 90, 1, 1 - 1 / 60)])
    assert max(shuffle_sizes) < 1.5 * sum(len(text) for _, text in rows)


def test_exact_matches_and_texts_are_shuffled_in_waves(spark, monkeypatch):
    stored_dfs, original_stored = [], passages.stored

    def stored_spy(df, label):
        stored_dfs.append((label, original_stored(df, label)))
        return stored_dfs[-1][1]

    monkeypatch.setattr(passages, "stored", stored_spy)
    monkeypatch.setattr(passages, "_MIN_WAVE_BYTES", 1)
    # Each synthetic text is a near-duplicate of the first.
    docs_df = documents(
        spark,
        [make_doc_with_passage(n, filler("copied", 600), 5, 5) for n in range(20)],
    )
    passages_df = find_repeated_passages(docs_df)
    assert_same_rows(passages_df, [(n, 0, 5, 605, 5, 605, 0, 1) for n in range(1, 20)])
    assert (
        sum(label == "exact-matches" and not df.isEmpty() for label, df in stored_dfs)
        > 1
    )
    joined_counts = [df.count() for label, df in stored_dfs if label == "seeded-texts"]
    assert max(joined_counts) < sum(joined_counts) == 20


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 2)), min_size=1))
def test_keeps_up_to_two_distinct_flanks_per_seed(pairs):
    retained = list(
        zip(*passages._keep_two_flanks_per_seed(*np.array(pairs).T), strict=True)
    )
    assert len(set(retained)) == len(retained) and set(retained) <= set(pairs)
    for seed in {seed for seed, _ in pairs}:
        num_distinct_flanks = sum(pair_seed == seed for pair_seed, _ in set(pairs))
        assert sum(pair_seed == seed for pair_seed, _ in retained) == min(
            num_distinct_flanks, 2
        )


def test_materialize_in_waves_cleans_up_shuffle_files(spark):
    def get_shuffle_blocks():
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return {
            name
            for name in disk_manager.getAllBlocks().mkString(" ").split()
            if "shuffle" in name
        }

    initial_blocks = get_shuffle_blocks()
    result_df = passages._materialize_in_waves(
        lambda wave: spark.range(wave, 400, 4).repartition(3), "numbers"
    )
    deadline = time.monotonic() + 5
    while get_shuffle_blocks() - initial_blocks and time.monotonic() < deadline:
        time.sleep(0.05)
    assert get_shuffle_blocks() <= initial_blocks
    assert sorted(row.id for row in result_df.collect()) == list(range(400))


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()
