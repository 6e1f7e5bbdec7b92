"""Headline classification with a user-supplied pretrained language model."""

import atexit
import json
import posixpath
import shutil
import tarfile
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crestcast.classifiers.base import Classifier, deduplicating_classifier
from crestcast.functions.sentiment import SENTIMENT_TYPE
from crestcast.session import get_shuffle_partitions
from crestcast.sources import filesystem

# Takes a batch of texts and returns a label and a score for each.
BatchModel = Callable[[list[str]], tuple[Sequence[str], Sequence[float]]]

# Required files of an exported model, and a mapping from common model labels to our three classes.
MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
LABEL_TO_CLASS = {
    "bearish": "bearish",
    "negative": "bearish",
    "neutral": "neutral",
    "bullish": "bullish",
    "positive": "bullish",
}


def batch_classifier(load_model: Callable[[], BatchModel]) -> Classifier:
    """Wrap any Python model to score distinct headlines. Each worker calls `load_model` once."""

    def classify(df: DataFrame) -> DataFrame:
        # Workers reuse broadcast values across tasks, so this acts as a per-worker model cache.
        model_cache = df.sparkSession.sparkContext.broadcast([])

        @F.pandas_udf(SENTIMENT_TYPE)
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            if not model_cache.value:
                model_cache.value.append(load_model())
            [model] = model_cache.value
            for headlines in batches:
                labels, scores = model(headlines.fillna("").tolist())
                yield pd.DataFrame({"label": labels, "score": scores})

        # Inference takes minutes per megabyte of text, so repartition for full parallelism.
        repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession))
        has_headline = F.col("headline").isNotNull()
        return repartitioned_df.withColumn(
            "sentiment", F.when(has_headline, predict("headline"))
        )

    return deduplicating_classifier(classify)


def onnx_classifier(
    spark: SparkSession,
    model_dir: str,
    label_to_class: Mapping[str, str] = LABEL_TO_CLASS,
) -> Classifier:
    """Build a classifier from an ONNX sequence classification model directory with `MODEL_FILES`.

    Spark copies the directory to each executor once. Remote models in the same application must
    have distinct directory names. Executors need `onnxruntime` and `tokenizers` installed.
    """
    missing = set(MODEL_FILES) - set(filesystem.list_names(spark, model_dir))
    if missing:
        raise FileNotFoundError(
            f"the model folder {model_dir} lacks {', '.join(sorted(missing))}"
        )
    name = _distribute_folder(spark, model_dir)
    return batch_classifier(
        lambda: OnnxModel(Path(SparkFiles.get(name)), label_to_class)
    )


def _distribute_folder(spark: SparkSession, model_dir: str) -> str:
    """Distribute a directory to the executors and return its name for `SparkFiles.get`."""
    uri = urlsplit(filesystem.to_uri(spark, model_dir))
    if uri.scheme != "file":
        spark.sparkContext.addFile(model_dir, recursive=True)
        return posixpath.basename(model_dir.rstrip("/"))
    # On a cluster, a local directory must be archived. New executors may fetch it at any time.
    staging_dir = Path(tempfile.mkdtemp(prefix="crestcast-model-"))
    atexit.register(shutil.rmtree, staging_dir, ignore_errors=True)
    archive_path = staging_dir / f"{staging_dir.name}.tar"
    with tarfile.open(archive_path, "w", dereference=True) as archive:
        archive.add(unquote(uri.path), "model")
    spark.sparkContext.addArchive(str(archive_path))
    return f"{archive_path.name}/model"


class OnnxModel:
    """An ONNX model loaded on an executor.

    Texts longer than the model's context window are split into windows rather than truncated.
    Class probabilities are averaged across the windows, weighted by window length.
    """

    MAX_WINDOW = 512
    WINDOWS_PER_CALL = 64

    def __init__(self, model_dir: Path, label_to_class: Mapping[str, str]) -> None:
        import onnxruntime
        import tokenizers

        config = json.loads((model_dir / "config.json").read_text())
        labels = [
            config["id2label"][str(i)].lower() for i in range(len(config["id2label"]))
        ]
        if unknown := set(labels) - set(label_to_class):
            raise ValueError(
                f"say which class the model's labels {sorted(unknown)} stand for"
            )
        self.classes = np.array([label_to_class[label] for label in labels])
        self.padding_id = config.get("pad_token_id") or 0

        self.tokenizer = tokenizers.Tokenizer.from_file(
            str(model_dir / "tokenizer.json")
        )
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        window_size = min(
            config.get("max_position_embeddings", self.MAX_WINDOW), self.MAX_WINDOW
        )
        self.room = window_size - self.tokenizer.num_special_tokens_to_add(False)

        # Use a single thread because Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            str(model_dir / "model.onnx"), options
        )

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        windows = [
            (i, ids) for i, text in enumerate(texts) for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        scores = np.zeros((len(texts), len(self.classes)))
        for start in range(0, len(windows), self.WINDOWS_PER_CALL):
            text_idx, token_ids = zip(
                *windows[start : start + self.WINDOWS_PER_CALL], strict=True
            )
            lengths = np.array([len(ids) for ids in token_ids])
            weighted = (
                self._probabilities(token_ids, lengths)
                * np.maximum(lengths, 1)[:, None]
            )
            np.add.at(scores, list(text_idx), weighted)
        return self.classes[scores.argmax(axis=1)], scores.max(axis=1) / scores.sum(
            axis=1
        )

    def _windows(self, text: str) -> list[list[int]]:
        tokens = self.tokenizer.encode(text, add_special_tokens=False)
        tokens.truncate(self.room)
        encoding = self.tokenizer.post_process(tokens)
        return [window.ids for window in (encoding, *encoding.overflowing)]

    def _probabilities(
        self, token_ids: Sequence[list[int]], lengths: np.ndarray
    ) -> np.ndarray:
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.full(mask.shape, self.padding_id, dtype=np.int64)
        input_ids[mask] = np.concatenate(token_ids)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        input_feed = {
            node.name: available_inputs[node.name] for node in self.session.get_inputs()
        }
        logits = self.session.run(None, input_feed)[0].astype(float)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
