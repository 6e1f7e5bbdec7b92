"""Test the headline sentiment classifiers on synthetic headlines."""

import os
import uuid

import numpy as np
import pytest

from crestcast.classifiers.pretrained import batch_classifier, onnx_classifier
from crestcast.classifiers.trained import TrainedClassifier, split_by_text
from crestcast.classifiers.word_list import word_list_classifier
from crestcast.operators.headlines import with_sentiment
from crestcast.queries.classifiers import score_sentiment_pretrained
from crestcast.sources.tables import SCHEMAS, create_small_df
from tests.onnx_model import export_model
from tests.support import assert_same_rows, to_sorted_rows


def score_headlines(spark, classifier, headlines):
    return with_sentiment(
        create_small_df(spark, zip(headlines), "headline string"), classifier
    )


@pytest.mark.parametrize("max_shipped", [100, 1], ids=["shipped", "joined"])
def test_word_list_sums_weights_of_ascii_letter_tokens(spark, max_shipped):
    terms_df = create_small_df(
        spark, [("rise", 1), ("fall", -2), ("ok", 3)], SCHEMAS["sentiment_terms"]
    )
    expected = [
        ("Rise, RISE and rise", 1, 4 / 5),
        ("rise-rise2fall", 0, 1 / 2),
        ("éfallé", -1, 3 / 4),
        ("éfallé", -1, 3 / 4),
        ("sunrise O\N{KELVIN SIGN}", 0, 1 / 2),
        ("word " * 10_000 + "fall", -1, 3 / 4),
        ("", 0, 1 / 2),
        (None, 0, None),
    ]
    classifier = word_list_classifier(terms_df, max_shipped)
    assert_same_rows(
        score_headlines(spark, classifier, [row[0] for row in expected]), expected
    )


def test_empty_word_list_predicts_neutral(spark):
    classifier = word_list_classifier(
        create_small_df(spark, [], SCHEMAS["sentiment_terms"])
    )
    assert_same_rows(score_headlines(spark, classifier, ["rise"]), [("rise", 0, 0.5)])


def test_batch_classifier_scores_each_distinct_text_once(spark):
    scored_count = spark.sparkContext.accumulator(0)

    def predict(texts):
        scored_count.add(sum(map(bool, texts)))
        return ["bullish" if "up" in text else "bearish" for text in texts], [
            0.9
        ] * len(texts)

    scored_df = score_headlines(
        spark, batch_classifier(lambda: predict), ["up"] * 50 + ["down", None]
    )
    assert_same_rows(
        scored_df, [("up", 1, 0.9)] * 50 + [("down", -1, 0.9), (None, 0, None)]
    )
    assert scored_count.value == 2


def test_model_is_loaded_once_per_worker(spark, settings):
    settings({"spark.sql.shuffle.partitions": "40"})

    def load_model():
        load_id = f"{os.getpid()} {uuid.uuid4()}"
        return lambda texts: ([load_id] * len(texts), 1.0)

    headlines_df = create_small_df(spark, zip(map(str, range(400))), "headline string")
    load_ids = {
        row.sentiment.label
        for row in batch_classifier(load_model)(headlines_df).collect()
    }
    assert len(load_ids) == len({load_id.split()[0] for load_id in load_ids}) < 40


def test_onnx_model_receives_correct_attention_mask_and_token_types(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "1"})

    def compute_probs(net_weight, num_tokens):
        exp_logits = np.exp(np.array([-net_weight, 0.5, net_weight]) / num_tokens)
        return exp_logits / exp_logits.sum()

    # Including the [CLS] token, the long text splits into windows of 8 and 3 tokens.
    expected = [
        ("", "neutral", compute_probs(0, 1).max()),
        ("rise", "bullish", compute_probs(3, 2).max()),
        ("shares fall again", "bearish", compute_probs(-3, 4).max()),
        (
            "word " * 7 + "fall fall",
            "bearish",
            (8 * compute_probs(0, 8) + 3 * compute_probs(-6, 3)).max() / 11,
        ),
    ]
    model_dir = export_model({"rise": 3, "fall": -3}, tmp_path / "pooling", window=8)
    headlines_df = create_small_df(
        spark, [row[:1] for row in expected], "headline string"
    )
    predictions_df = onnx_classifier(spark, model_dir)(headlines_df).select(
        "headline", "sentiment.*"
    )
    assert_same_rows(predictions_df, expected, tolerance=1e-6)


def test_local_model_dirs_are_distributed_in_cluster_compatible_form(
    spark, tmp_path, monkeypatch
):
    def mock_add_file(path, recursive=False):
        assert not os.path.isdir(
            path
        ), "outside local mode, addFile refuses a local folder"

    monkeypatch.setattr(spark.sparkContext, "addFile", mock_add_file)
    for subdir, weight, label in (("old one", 3, 1), ("new one", -3, -1)):
        (tmp_path / subdir).mkdir()
        model_dir = export_model(
            {"rise": weight}, tmp_path / subdir / "model", window=8
        )
        [row] = score_headlines(
            spark, onnx_classifier(spark, model_dir), ["rise"]
        ).collect()
        assert row.sentiment_label == label


def test_rejects_missing_or_incomplete_pretrained_model(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="spark.crestcast.sentimentModel"):
        score_sentiment_pretrained(spark, odd_dir)
    (tmp_path / "config.json").write_text("{}")
    with pytest.raises(FileNotFoundError, match="lacks model.onnx, tokenizer.json"):
        onnx_classifier(spark, str(tmp_path))


def test_trained_classifier_scores_headlines_after_save_and_load(spark, tmp_path):
    valid_rows = [
        ("profits rise", "bullish"),
        ("no rise", "bearish"),
        ("a note", "neutral"),
    ] * 20
    invalid_rows = [
        ("profits rise", "unsure"),
        (None, "bearish"),
        ("no rise", None),
    ] * 50
    labelled_df = create_small_df(
        spark, valid_rows + invalid_rows, "headline string, sentiment string"
    )
    TrainedClassifier.fit(labelled_df, buckets=1024).save(f"{tmp_path}/model")

    headlines = [
        "Profits rise 5%",
        "PROFITS RISE 5%",
        "Still no rise",
        "A note",
        "",
        None,
    ]
    rows = to_sorted_rows(
        score_headlines(spark, TrainedClassifier.load(f"{tmp_path}/model"), headlines)
    )
    predictions = {headline: prediction for headline, *prediction in rows}
    assert [predictions[headline][0] for headline in headlines[:4]] == [1, 1, -1, 0]
    assert predictions["Profits rise 5%"] == predictions["PROFITS RISE 5%"]
    assert predictions[""][1] == pytest.approx(1 / 3)
    assert predictions[None] == [0, None]


def test_label_mapping_is_stable_when_training_classes_are_missing(spark):
    labelled_df = create_small_df(
        spark, [("up", "bullish")] * 9, "headline string, sentiment string"
    )
    classifier = TrainedClassifier.fit(labelled_df, buckets=64)
    assert score_headlines(spark, classifier, ["up"]).first().sentiment_label == 1


def test_duplicate_texts_are_assigned_to_same_split(spark):
    labels = ["bullish", "bearish", "Bullish"]
    rows = [(f"text {n}", label) for n in range(1000) for label in labels]
    labelled_df = create_small_df(
        spark, [*rows, (None, "bullish")], "headline string, sentiment string"
    )
    split_pdf = split_by_text(labelled_df).toPandas()
    assert len(split_pdf) == len(rows)
    assert set(split_pdf.split[split_pdf.sentiment == "Bullish"]) == {"unlabeled"}
    splits_by_headline = (
        split_pdf[split_pdf.sentiment != "Bullish"].groupby("headline").split.agg(set)
    )
    assert all(len(splits) == 1 for splits in splits_by_headline)
    assert 160 < sum(splits == {"test"} for splits in splits_by_headline) < 240
