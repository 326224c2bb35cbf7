"""Hard negatives: vectors of another label that score almost as high with an anchor as one of its own label does.

Scores are whole numbers: components are scaled and floored, and blocks of anchors are multiplied with blocks of rows
by Strassen's recursion, so every machine finds the same scores and the same order.

Anchors and rows form a grid of blocks. A task multiplies one block of anchors, which it holds, with one block of
rows, which it reads in batches, and keeps the best few partners of every anchor. These short lists are mergeable:
the best of a row of blocks are the best among the lists of its blocks. A first pass over the grid finds the
positives of each anchor, a second one the negatives in the window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import scratch_path

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
WINDOW = (80, 100)

LARGEST = 1 << 24        # of a scaled component; scores then fit 64 bits
BLOCK_CELLS = 1 << 22    # components of a block that a task holds
TILE_ANCHORS = 256       # anchors multiplied at a time
LEAF = 32                # matrices with a side of this length or less are multiplied directly
NOTHING = -(1 << 62)     # below every score


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's recursion; odd sides are padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        # products in doubles are exact, and much faster, while every sum stays below 2**53
        if k * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2.0 ** 53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return multiply(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    i, j, l = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2, p3 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    p4, p5 = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    p6, p7 = multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    out = np.empty((m, n), np.int64)
    out[:i, :l], out[:i, l:], out[i:, :l], out[i:, l:] = p1 + p4 - p5 + p7, p3 + p5, p2 + p4, p1 - p2 + p3 + p6
    return out


class Best:
    """The best ``size`` partners of each of ``n`` rows: highest score first, ties by smaller identifier."""

    def __init__(self, n: int, size: int) -> None:
        self.scores = np.full((n, size), NOTHING, np.int64)
        self.ids = np.full((n, size), np.iinfo(np.int64).max, np.int64)

    def offer(self, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge partners given as (row, score, id) into the lists."""
        good = score >= self.scores[row, -1]
        row, score, ids = row[good], score[good], ids[good]
        if not len(row):
            return
        size, rows = self.scores.shape[1], np.unique(row)
        row = np.concatenate([np.repeat(rows, size), row])
        score = np.concatenate([self.scores[rows].ravel(), score])
        ids = np.concatenate([self.ids[rows].ravel(), ids])
        order = np.lexsort((ids, -score, row))
        first = order[np.searchsorted(row[order], rows)[:, None] + np.arange(size)]
        self.scores[rows], self.ids[rows] = score[first], ids[first]


def _matrix(cells: pa.ListArray) -> np.ndarray:
    """Rows of components; shorter ones are padded with zeros."""
    lengths = np.diff(cells.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = cells.flatten().to_numpy()
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    width = max(anchors.shape[1], rows.shape[1])
    widen = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
    return multiply(widen(anchors), widen(rows).T)


class _Positives:
    """Best partners of the same label within one block of rows."""

    fields = [("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())]

    def __init__(self, ids, labels, cells, _, size: int) -> None:
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels, self.cells = ids[order], labels[order], cells[order]
        self.best = Best(len(ids), size)

    def meet(self, ids, labels, cells) -> None:
        # rows come sorted by label, so a batch concerns few of the anchors
        low, high = np.searchsorted(self.labels, labels.min()), np.searchsorted(self.labels, labels.max(), "right")
        for at in range(low, high, TILE_ANCHORS):
            tile = slice(at, min(high, at + TILE_ANCHORS))
            scores = _scores(self.cells[tile], cells)
            fits = (self.labels[tile, None] == labels) & (self.ids[tile, None] != ids) & (scores >= self.best.scores[tile, -1:])
            row, column = np.nonzero(fits)
            self.best.offer(row + at, scores[row, column], ids[column])

    def found(self) -> list[np.ndarray]:
        row, place = np.nonzero(self.best.scores > NOTHING)
        return [self.ids[row], self.best.ids[row, place], self.best.scores[row, place]]


class _Negatives:
    """Best partners of another label in the window below each positive's score, within one block of rows."""

    fields = [("anchor_id", pa.int64()), ("lane", pa.int32()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
              ("negative_id", pa.int64()), ("negative_score", pa.int64())]

    def __init__(self, ids, labels, cells, positives: list[list[dict]], size: int, window: tuple[int, int]) -> None:
        self.ids, self.labels, self.cells = ids, labels, cells
        self.lanes = max(map(len, positives))
        self.ids_of = np.zeros((len(ids), self.lanes), np.int64)
        self.low, self.high = np.full(self.ids_of.shape, 1, np.int64), np.zeros(self.ids_of.shape, np.int64)
        self.score_of = self.high.copy()
        for i, found in enumerate(positives):
            for lane, positive in enumerate(found):
                score = positive["score"]
                self.ids_of[i, lane], self.score_of[i, lane] = positive["id"], score
                self.low[i, lane], self.high[i, lane] = -(-window[0] * score // 100), window[1] * score // 100
        self.best = Best(len(ids) * self.lanes, size)

    def meet(self, ids, labels, cells) -> None:
        for at in range(0, len(self.ids), TILE_ANCHORS):
            tile = slice(at, at + TILE_ANCHORS)
            scores = _scores(self.cells[tile], cells)
            # what a lane's list would take: in its window and no worse than its last entry
            worst = self.best.scores[:, -1].reshape(-1, self.lanes)[tile]
            low, high = np.maximum(self.low[tile], worst), self.high[tile]
            open_ = low <= high
            fits = ((scores >= np.where(open_, low, -NOTHING).min(1)[:, None]) & (scores <= np.where(open_, high, NOTHING).max(1)[:, None])
                    & (self.labels[tile, None] != labels))
            row, column = np.nonzero(fits)
            score = scores[row, column]
            for lane in range(self.lanes):
                inside = (score >= low[row, lane]) & (score <= high[row, lane])
                self.best.offer((row[inside] + at) * self.lanes + lane, score[inside], ids[column[inside]])

    def found(self) -> list[np.ndarray]:
        row, place = np.nonzero(self.best.scores > NOTHING)
        anchor, lane = row // self.lanes, row % self.lanes
        return [self.ids[anchor], lane.astype(np.int32), self.ids_of[anchor, lane], self.score_of[anchor, lane],
                self.best.ids[row, place], self.best.scores[row, place]]


def _grid_task(block: type, *settings):
    """Runs through blocks sorted by (anchor block, row block), anchors before rows, and returns each block's lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in block.fields]
        key, held, current = None, [], None

        def finish():
            if current is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, (_, kind) in zip(current.found(), block.fields)], names=names)

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("anchor_block", "row_block", "is_row")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)] if len(keys) else [0]
            for start, end in zip(cuts, cuts[1:]):
                part, (anchor_block, row_block, is_row) = batch.slice(start, end - start), keys[start]
                if key != (anchor_block, row_block):
                    yield from finish()
                    key, held, current = (anchor_block, row_block), [], None
                if not is_row:
                    held.append(part)
                    continue
                if current is None:
                    if not held:
                        continue  # no anchor fell into this block
                    anchors = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    current, held = block(anchors.column("id").to_numpy(), anchors.column("label").to_numpy(),
                                          _matrix(anchors.column("cells")), anchors.column("positives").to_pylist(), *settings), []
                current.meet(part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("cells")))
        yield from finish()
    return run


def _grid(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], task: Callable, schema: str) -> DataFrame:
    """Every block of ``anchors`` meets every block of ``rows`` in one task."""
    anchor_blocks, row_blocks = blocks
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ["anchor_block", "row_block", "is_row", "label", "id", "cells", "positives"]
    held = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks)).withColumn("is_row", F.lit(0))
    read = (rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks)).withColumn("is_row", F.lit(1))
            .withColumn("positives", F.lit(None).cast(anchors.schema["positives"].dataType)))
    return (held.select(*columns).unionAll(read.select(*columns)).repartition("anchor_block", "row_block")
            .sortWithinPartitions("anchor_block", "row_block", "is_row", "label").mapInArrow(task, schema))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``is_anchor`` marks.

    ``vectors`` has ``vec_id`` and ``label`` (whole numbers) and ``embedding``. A score is the inner product of two
    vectors whose components are scaled by ``scale`` and floored. Each anchor's positives are its best ``positives``
    rows of the same label; for each, the best ``negatives`` rows of other labels are returned whose score lies
    within ``window``, in percent of the positive's score. Ties go to the smaller identifier.

    Rows take no part if their identifier, label, vector or a component is null, if a component is not finite, or
    beyond ``2**24`` once scaled. Vectors of unequal length are compared as if padded with zeros; an empty one
    scores 0. Rows with the anchor's identifier are never its partners. Of anchors that share an identifier one counts;
    other repeated rows count, and are listed, as often as they occur. Other columns are not looked at.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "negatives")
    scaled = lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))
    sound = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", sound))
    shape = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
             F.transform("embedding", lambda x: scaled(x).cast("int")).alias("cells")]
    rows = usable.select(*shape)
    anchors = usable.where(is_anchor).select(*shape).groupBy("id").agg(F.min(F.struct("label", "cells")).alias("row"))
    anchors.select("id", "row.label", "row.cells").write.parquet(f"{folder}/anchors")
    anchors = spark.read.schema(rows.schema).parquet(f"{folder}/anchors")

    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("cells")).alias("width")).first()
    block_rows = max(TILE_ANCHORS, BLOCK_CELLS // max(1, size.width or 1))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole_blocks = lambda count, least: max(1, -(-count // block_rows), least)
    # small tables are cut finer, so that all tasks have work
    blocks = whole_blocks(anchors.count(), 1), whole_blocks(size.rows, min(tasks, size.rows // 1024))

    found = _grid(anchors.withColumn("positives", F.array().cast("array<struct<score:long,id:long>>")), rows, blocks,
                  _grid_task(_Positives, positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    # at most ``positives`` entries an anchor
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_score").alias("score"), F.col("positive_id").alias("id"))).alias("positives"))
    chosen = anchors.join(chosen, "id")
    chosen.write.parquet(f"{folder}/positives")
    chosen = spark.read.schema(chosen.schema).parquet(f"{folder}/positives")

    found = _grid(chosen, rows, blocks, _grid_task(_Negatives, negatives, window),
                  "anchor_id long, lane int, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "lane").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
