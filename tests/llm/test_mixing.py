"""Tests for balanced sampling with the cube method."""

import random

import numpy as np
import pytest

from crestcast.llm.mixing import LANDING_ROWS, apply_mix, run_flight_phase, plan_mix
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_rows


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng, num_trials = np.random.default_rng(0), 3000
    sizes = np.r_[np.zeros(6), rng.integers(1, 500, 54)]
    probs = rng.random(60)
    random_keys = rng.integers(0, 2**63, 60 * num_trials)
    block_ids = np.repeat(np.arange(num_trials), 60)
    updated_probs = run_flight_phase(
        block_ids, np.tile(sizes, num_trials), np.tile(probs, num_trials), random_keys
    ).reshape(num_trials, 60)
    assert updated_probs @ sizes == pytest.approx(probs @ sizes)
    assert updated_probs.sum(axis=1) == pytest.approx(probs.sum())
    assert (~np.isin(updated_probs, [0, 1])).sum(axis=1).max() <= LANDING_ROWS
    assert updated_probs.mean(axis=0) == pytest.approx(probs, abs=0.04)


def test_excess_from_capped_sources_is_redistributed(spark):
    # Of the 1,665-word budget, B is capped at 20, then é at 200; a and null split the other 1,445 at 1:3.
    source_sizes = {"B": 10, "a": 400, "é": 100, None: 600}
    rows = [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(source_sizes.items())
    ]
    plan_df = plan_mix(documents(spark, rows), (3, 1, 2), 1.5, 2)
    expected = [("B", 10, 20, 2), ("é", 100, 200, 2)]
    expected += [("a", 400, 361.25, 1), (None, 600, 1083.75, 2)]
    assert_same_rows(
        plan_df.select("source", "source_size", "target", "copies"), expected
    )


@pytest.mark.parametrize("block_rows", [4096, 100], ids=["one flight", "three flights"])
def test_word_and_document_counts_are_balanced_regardless_of_partitioning(
    spark, block_rows
):
    rng = random.Random(0)
    sources = rng.choices(["hot", "x", "y"], [2, 1, 1], k=5000)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, s)
        for n, s in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    input_dfs = (docs_df, docs_df.repartition(7))
    plan, repartitioned_plan = (
        plan_mix(df, (3, 1, 2), 1.3, 2, 1, block_rows).toArrow() for df in input_dfs
    )
    assert_same_rows(plan, repartitioned_plan)
    assert len(plan) == len(rows)
    for _, group in plan.to_pandas().groupby("source"):
        rate = group.target.max() / group["size"].sum()
        assert set(group.copies) == {int(rate), int(rate) + 1}
        # Sampling each document independently would miss the target by about this many words.
        independent_std = np.sqrt(rate % 1 * (1 - rate % 1)) * np.linalg.norm(
            group["size"]
        )
        assert group["size"] @ group.copies == pytest.approx(
            group.target.max(), abs=independent_std / 5
        )
        assert group.copies.sum() == pytest.approx(rate * len(group), abs=LANDING_ROWS)


def test_plan_and_apply_mix_handle_edge_case_rows(spark):
    docs_df = documents(spark, edge_case_rows())
    plan_df = plan_mix(docs_df, [1], 5, 2)
    expected_plan = [
        (doc_id, len((text or "").encode().split()), 2)
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(plan_df.select("doc_id", "size", "copies"), expected_plan)
    copy_counts = {
        row: 2 * edge_case_rows().count(row)
        for row in edge_case_rows()
        if row[0] is not None
    }
    expected_mix = [
        (*row, i + 1) for row, count in copy_counts.items() for i in range(count)
    ]
    assert_same_rows(
        apply_mix(docs_df, plan_df).select("doc_id", "text", "copy_no"), expected_mix
    )


def test_plans_no_copies_for_empty_input_or_null_text(spark):
    assert plan_mix(documents(spark, []), [1], 1.5, 2).isEmpty()
    assert_same_rows(
        plan_mix(documents(spark, [(1, None)]), [1], 1.5, 2), [(1, None, 0, 0, 0, 0)]
    )
