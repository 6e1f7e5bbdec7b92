"""A minimal synthetic ONNX classifier whose output depends on all three of its inputs.

The logits are the token and token-type class scores, summed and mean-pooled over unmasked tokens.
Padding and the second token type have large scores to expose incorrect masks or token type IDs.
"""

import json
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

# ONNX TensorProto data type codes.
_FLOAT, _INT64 = 1, 7
_NODES = [
    ("Gather", "words input_ids", "by_word"),
    ("Gather", "types token_type_ids", "by_type"),
    ("Gather", "switch attention_mask", "mask"),
    ("Add", "by_word by_type", "by_token"),
    ("Mul", "by_token mask", "masked"),
    ("ReduceSum", "masked axis", "sums"),
    ("ReduceSum", "mask axis", "lengths"),
    ("Div", "sums lengths", "means"),
    ("Squeeze", "means axis", "logits"),
]


def export_model(term_weights: dict[str, int], model_dir: Path, window: int) -> str:
    """Write the model, tokenizer and config to `model_dir` and return its path.

    The class scores are [-weight, 0, weight] for each word and [0, 0.5, 0] for the [CLS] token.
    """
    scores = {"[PAD]": [0, 0, 99], "[UNK]": [0, 0, 0], "[CLS]": [0, 0.5, 0]}
    scores |= {word: [-weight, 0, weight] for word, weight in term_weights.items()}
    tokenizer = Tokenizer(
        models.WordLevel({word: i for i, word in enumerate(scores)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", None, [("[CLS]", 2)]
    )
    labels = dict(enumerate(["negative", "neutral", "positive"]))
    config = {"id2label": labels, "max_position_embeddings": window}

    model_dir.mkdir()
    (model_dir / "tokenizer.json").write_text(tokenizer.to_str())
    (model_dir / "config.json").write_text(json.dumps(config))
    (model_dir / "model.onnx").write_bytes(_encode_model([*scores.values()]))
    return str(model_dir)


def _encode_model(token_scores: list[list[float]]) -> bytes:
    """Serialize the model (ONNX opset 13) using raw protobuf field numbers."""
    initializers = {
        "words": token_scores,
        "types": [[0, 0, 0], [99, 0, 0]],
        "switch": [[0], [1]],
    }
    fields = [
        (2, "pooling"),
        (5, _encode_fields((1, 1), (2, _INT64), (7, 1), (8, "axis"))),
    ]
    for name, rows in initializers.items():
        shape = [(1, len(rows)), (1, len(rows[0]))]
        data = np.array(rows, "<f4").tobytes()
        fields.append((5, _encode_fields(*shape, (2, _FLOAT), (8, name), (9, data))))
    for operator, inputs, output in _NODES:
        input_fields = [(1, name) for name in inputs.split()]
        fields.append((1, _encode_fields(*input_fields, (2, output), (4, operator))))
    fields += [
        (11, _encode_value_info(name, _INT64))
        for name in ("input_ids", "attention_mask", "token_type_ids")
    ]
    graph = _encode_fields(*fields, (12, _encode_value_info("logits", _FLOAT)))
    return _encode_fields((1, 7), (7, graph), (8, _encode_fields((2, 13))))


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_fields(
        (1, name), (2, _encode_fields((1, _encode_fields((1, element_type)))))
    )


def _encode_fields(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs in protobuf wire format.

    Integers are one-byte varints, so they must be below 128. Length prefixes always use two bytes.
    """
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts.append(bytes([field_number << 3, value]))
        else:
            data = value.encode() if isinstance(value, str) else value
            parts.append(
                bytes([field_number << 3 | 2, 128 | len(data) % 128, len(data) // 128])
                + data
            )
    return b"".join(parts)
