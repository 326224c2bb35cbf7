"""Labelled training samples for the text classifiers, and bounded slices of long texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, column: str, per_class: int,
                    text_chars: int = 50_000) -> DataFrame:
    """Up to ``per_class`` whole texts of each class (0 and 1) and their labels, as one sorted partition.

    The ids are chosen by a hash among those labelled without contradiction, so any two runs agree, and only
    the chosen texts travel. Texts beyond ``text_chars`` characters are passed over, which bounds the
    sample: ``2 * per_class * text_chars`` characters at most.
    """
    judged = (labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(column).alias("label"), F.max(column).alias("other"))
              .where("label = other").select("doc_id", "label"))
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = judged.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    # at most 2 * per_class short rows are broadcast
    return (documents.select("doc_id", "text").where(F.length("text").between(1, text_chars))
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .repartition(1).sortWithinPartitions(order, "doc_id").select("text", F.col("label").cast("float").alias("label")))


def fitted(sample: DataFrame, fit: Callable) -> dict:
    """The attributes of the model that ``fit(texts, labels)`` returns, trained in a task beside the sample.

    Only the model comes to the driver.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            labels += batch.column("label").to_pylist()
        model = pickle.dumps(vars(fit(texts, np.array(labels, np.float32))))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])

    row = sample.mapInArrow(train, "model binary").first()
    return pickle.loads(row.model) if row else vars(fit([], np.zeros(0, np.float32)))


def slices(texts: list[str], size: int) -> tuple[list[str], np.ndarray]:
    """The texts cut, between words where there is a space, into pieces of about ``size`` characters.

    Returns the pieces and the index of the text each one comes from. Nothing is left out, so work whose
    memory grows with a piece stays bounded however long a text is.
    """
    pieces, owner = [], []
    for i, text in enumerate(texts):
        at = 0
        while len(text) - at > size:
            cut = text.rfind(" ", at + size // 2, at + size) + 1 or at + size
            pieces.append(text[at:cut])
            owner.append(i)
            at = cut
        pieces.append(text[at:])
        owner.append(i)
    return pieces, np.array(owner, np.int64)


def blocks(pieces: list[str], size: int) -> list[slice]:
    """Runs of consecutive pieces holding about ``size`` characters each."""
    out, first, held = [], 0, 0
    for i, piece in enumerate(pieces):
        held += len(piece)
        if held >= size:
            out.append(slice(first, i + 1))
            first, held = i + 1, 0
    if first < len(pieces):
        out.append(slice(first, len(pieces)))
    return out
