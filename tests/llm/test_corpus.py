"""Tests for joining per-document decisions to the corpus by document ID."""

from crestcast.llm.corpus import join_by_id
from crestcast.sources.tables import create_small_df
from tests.llm.support import documents
from tests.support import assert_same_rows


def test_join_by_id_deduplicates_before_single_text_shuffle(spark, capsys):
    docs_df = documents(
        spark, [*[(1, "short")] * 500, (1, "the longest"), (2, None), (None, "a")]
    )
    joined_df = join_by_id(
        docs_df, create_small_df(spark, [(1,), (2,)], "doc_id bigint"), "left_semi"
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2
    assert "WindowGroupLimit" in plan.split("Exchange")[1]
    assert_same_rows(joined_df, documents(spark, [(1, "the longest"), (2, None)]))
