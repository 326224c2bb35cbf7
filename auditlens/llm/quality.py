"""Quality scores from a byte-level convolutional network.

Every filter looks at ``WIDTH`` consecutive UTF-8 bytes and is a table of one learned weight a byte value and
place. A document is covered whole by overlapping chunks; each filter keeps its strongest response in a chunk
(max-pooling), the rectified responses are averaged over the document's chunks, and a logistic layer combines
them into one probability. Only numpy is needed, to train and to score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.labels import blocks, fitted, labelled_sample, slices

WIDTH = 6
FILTERS = 16
# A chunk is two strides of bytes, so each byte but those at the ends lies in two chunks.
STRIDE = 96
# The most labelled documents of each class a model is fitted on; scoring has no such bound.
SAMPLE_PER_CLASS = 1500


def lay_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text padded with zeros to whole strides, and the text that each stride is of."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    strides = np.array([max(1, -(-len(b) // STRIDE)) for b in raw], np.int64)
    laid = b"".join(b.ljust(n * STRIDE, b"\0") for b, n in zip(raw, strides.tolist()))
    return np.frombuffer(laid, np.uint8), np.repeat(np.arange(len(texts)), strides)


@dataclass
class QualityModel:
    """Filters (place, byte, filter), their biases, and the logistic layer over the pooled responses."""

    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, laid: np.ndarray) -> np.ndarray:
        """Every filter's response at every byte; bytes after the end count as zeros."""
        padded = np.concatenate([laid, np.zeros(WIDTH - 1, np.uint8)])
        out = np.take(self.filters[0], padded[:len(laid)], axis=0)
        for place in range(1, WIDTH):
            out += np.take(self.filters[place], padded[place:place + len(laid)], axis=0)
        return out

    def score(self, texts: list[str], block_chars: int = 200_000) -> np.ndarray:
        """Probability (0 to 1) that each text is of good quality; an empty text is scored as one blank chunk."""
        total, chunks = np.zeros((len(texts), FILTERS)), np.zeros(len(texts))
        pieces, owner = slices(texts, block_chars)
        for part in blocks(pieces, block_chars):
            laid, text = lay_out(pieces[part])
            pooled = self.responses(laid).reshape(-1, STRIDE, FILTERS).max(1)
            pooled, of_text = _join_halves(pooled, text)
            pooled = np.maximum(pooled + self.biases, 0)
            first = np.flatnonzero(np.diff(of_text, prepend=-1))
            np.add.at(total, owner[part][of_text[first]], np.add.reduceat(pooled, first))
            np.add.at(chunks, owner[part][of_text[first]], np.diff(np.append(first, len(of_text))))
        logits = total / np.maximum(chunks, 1)[:, None] @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _pairs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second stride of every chunk: neighbours of one text, or a text's only stride twice."""
    follows = np.append(text[1:] == text[:-1], False)
    alone = np.append(True, text[1:] != text[:-1]) & ~follows
    first = np.flatnonzero(follows | alone)
    return first, first + follows[first]


def _join_halves(pooled: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, second = _pairs(text)
    return np.maximum(pooled[first], pooled[second]), text[first]


def fit(texts: list[str], labels: np.ndarray, epochs: int = 10, batch: int = 40, rate: float = 0.02,
        seed: int = 0) -> QualityModel:
    """Train the network on whole labelled texts by mini-batches of documents.

    With no text, or a single class, the model scores everything at the (smoothed) share of good labels.
    """
    share = (float(np.sum(labels)) + 0.5) / (len(labels) + 1)
    rng = np.random.default_rng(seed)
    values = {"filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
              "biases": np.zeros(FILTERS, np.float32), "weights": rng.normal(0, 0.3, FILTERS).astype(np.float32),
              "bias": np.float32(np.log(share / (1 - share)))}
    if len(set(labels.tolist())) < 2:
        return QualityModel(values["filters"], values["biases"], values["weights"] * 0, float(values["bias"]))
    mean, square = {k: 0.0 for k in values}, {k: 0.0 for k in values}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            model = QualityModel(**values)
            laid, text = lay_out([texts[i] for i in chosen])
            response = model.responses(laid).reshape(-1, STRIDE, FILTERS)
            best = response.argmax(1)
            pooled = np.take_along_axis(response, best[:, None], 1)[:, 0]
            first, second = _pairs(text)
            from_second = pooled[second] > pooled[first]
            stride = np.where(from_second, second[:, None], first[:, None])
            held = np.maximum(pooled[first], pooled[second]) + model.biases
            count = np.bincount(text[first], minlength=len(chosen)).astype(np.float32)
            start = np.flatnonzero(np.diff(text[first], prepend=-1))
            vector = np.add.reduceat(np.maximum(held, 0), start) / count[:, None]
            error = (1 / (1 + np.exp(-(vector @ model.weights + model.bias))) - labels[chosen]) / len(chosen)
            back = ((error / count)[text[first]][:, None] * model.weights * (held > 0)).astype(np.float32)
            position = stride * STRIDE + np.take_along_axis(best, stride, 0)
            padded = np.concatenate([laid, np.zeros(WIDTH - 1, np.uint8)])
            cell = np.stack([(place * 256 + padded[position + place].astype(np.int64)) * FILTERS
                             for place in range(WIDTH)]) + np.arange(FILTERS)
            gradient = {
                "filters": np.bincount(cell.ravel(), np.broadcast_to(back, cell.shape).ravel(),
                                       WIDTH * 256 * FILTERS).reshape(values["filters"].shape),
                "biases": back.sum(0), "weights": vector.T @ error, "bias": error.sum()}
            step += 1
            for k, g in gradient.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                scale = np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8
                values[k] = (values[k] - rate * mean[k] / (1 - 0.9 ** step) / scale).astype(np.float32)
    return QualityModel(values["filters"], values["biases"], values["weights"], float(values["bias"]))


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit a network on up to ``per_class`` documents of each class of ``labels.quality``."""
    return QualityModel(**fitted(labelled_sample(documents, labels, "quality", per_class), fit))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that ``text`` is of good quality, over the whole text; null counts as empty."""
    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(values.tolist()))

    return score(F.coalesce(text, F.lit("")))
