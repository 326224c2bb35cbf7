"""Near-duplicate documents: SuperMinHash signatures, banding, verification and union-find grouping.

A document is its set of word shingles. SuperMinHash gives each shingle a random order of the signature's places
and a rank that grows along it, so the places of one signature are correlated, estimates vary less than with
independent hashes, and work on a document stops once every place holds a rank that later ones can't beat.

Bands of the signature are buckets that similar documents share. Candidates are confirmed on their full sets, so
no link is guessed, and the chance that two documents at the threshold share no bucket is about 1 in 50,000.

Copies of one set are one node. In a bucket, members are first compared with its smallest node only, and links
are grouped. Other pairs within a bucket are compared only where its members are then still in different groups,
and where they can be similar at all: a document has to share four fifths of its shingles with others to be linked
with any. So a thousand versions of one page cost about a thousand comparisons instead of half a million, and no
link that would join two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.llm.labels import blocks
from auditlens.session import checkpoint_root, scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
BANDS = 36
BAND_ROWS = 6

LONGS = T.ArrayType(T.LongType())
_WORDS = 16
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text, 64-bit hash), sorted.

    Words are what white space separates, with A-Z lower-cased. A text of fewer words than a shingle has one
    shingle of all its words; a text without words has none.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    laid = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    space = _SPACE[laid]
    edge = np.diff(space.astype(np.int8), prepend=1)
    begin, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    size = end - begin
    letter = np.flatnonzero(~space)
    place = np.arange(len(letter)) - np.repeat(np.cumsum(size) - size, size)
    powers = np.cumprod(np.full(int(size.max()), _STEP, np.uint64))
    word = np.add.reduceat((_LOWER[laid[letter]].astype(np.uint64) + np.uint64(1)) * powers[place], np.cumsum(size) - size)
    word = _mixed(word ^ size.astype(np.uint64))
    starts = np.cumsum([0] + [len(b) + 1 for b in raw])
    text = np.searchsorted(starts, begin, side="right") - 1

    first = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff(np.append(first, len(text)))
    length = np.minimum(np.repeat(count, count), words)
    starts_shingle = np.arange(len(text)) - np.repeat(first, count) <= np.repeat(count, count) - length
    at = np.flatnonzero(starts_shingle)
    padded = np.concatenate([word, np.zeros(words, np.uint64)])
    shingle = np.zeros(len(at), np.uint64)
    for k in range(words):
        shingle = np.where(k < length[at], _mixed(shingle * _STEP + padded[at + k]), shingle)
    order = np.lexsort((shingle, text[at]))
    of, shingle = text[at][order], shingle[order]
    new = np.append(True, (np.diff(of) != 0) | (shingle[1:] != shingle[:-1]))
    return of[new], shingle[new]


def superminhash(of: np.ndarray, shingles: np.ndarray, texts: int, places: int, block: int = 40_000) -> np.ndarray:
    """Signatures (text, place) of sets given as sorted (text, shingle).

    In round j each shingle offers the rank j + random to place j of its own order of the places. All places of
    a text that hold ranks below j + 1 are final, and when all do, its shingles take no further part.
    """
    signature = np.full(texts * places, np.iinfo(np.uint64).max)
    turn = np.arange(1, places + 1, dtype=np.uint64) * _STEP
    for at in range(0, len(of), block):
        text, shingle = of[at:at + block], shingles[at:at + block]
        order = np.broadcast_to(np.arange(places, dtype=np.uint16), (len(text), places)).copy()
        for j in range(places):
            random = _mixed(shingle + turn[j])
            swap = j + ((random >> np.uint64(32)) * np.uint64(places - j) >> np.uint64(32)).astype(np.int64)
            row = np.arange(len(text))
            chosen = order[row, swap]
            order[row, swap] = order[:, j]
            rank = (np.uint64(j) << np.uint64(32)) | (random & np.uint64(0xFFFFFFFF))
            np.minimum.at(signature, text * places + chosen, rank)
            here, which = np.unique(text, return_inverse=True)
            open_ = signature.reshape(texts, places)[here].max(1) >= np.uint64(j + 1) << np.uint64(32)
            if not open_.any():
                break
            if not open_.all():
                stay = open_[which]
                text, shingle, order = text[stay], shingle[stay], order[stay]
    return signature.reshape(texts, places)


def _buckets(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One number a text and band, equal where all rows of the band are."""
    parts = signature.reshape(len(signature), bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for row in range(rows):
        key = _mixed(key * _STEP + parts[:, :, row])
    return key.astype(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.astype(np.int64)))


def _sign(words: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Set size, set digest and buckets of every text."""
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for part in blocks(texts, 300_000):
                n = part.stop - part.start
                of, shingles = shingle_sets(texts[part], words)
                size = np.bincount(of, minlength=n)
                # order-free sums of two mixings identify a set
                digest = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                for total, salt in zip(digest, (np.uint64(1), np.uint64(2))):
                    np.add.at(total, of, _mixed(shingles * np.uint64(3) + salt))
                bucket = _buckets(superminhash(of, shingles, n, bands * rows), bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(part.start, n), pa.array(size.astype(np.int64)), pa.array(digest[0].astype(np.int64)),
                     pa.array(digest[1].astype(np.int64)), _lists(bucket[size > 0].ravel(), np.where(size > 0, bands, 0))],
                    names=["doc_id", "n_shingles", "s1", "s2", "buckets"])
    return sign


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in blocks(texts, 300_000):
                n = part.stop - part.start
                of, shingles = shingle_sets(texts[part], words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(part.start, n), _lists(shingles, np.bincount(of, minlength=n))],
                    names=["node", "shingles"])
    return sets


def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` of one task become links from each node to the smallest of its group."""
    for batch in batches:
        parent: dict = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, batch.schema.field("a").type),
                                          pa.array([root(x) for x in nodes], batch.schema.field("a").type)], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Groups of linked nodes: ``node`` and ``component``, the smallest node it can reach, where that is another.

    Links ``(a, b)`` are first grouped by union-find within each task. Then neighbours are moved to the smallest
    node of their neighbourhood, in turns above and below every node, until nothing changes; each turn's links
    are checkpointed. A node with any number of links is only ever aggregated and joined.
    """
    checkpoint_root(links.sparkSession)

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select("a", "b").where("a <> b").mapInArrow(union_find, links.select("a", "b").schema).distinct().checkpoint()
    before = state(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        above = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = above.groupBy("a").agg(F.min("b").alias("low"))
        moved = above.join(low, "a")
        edges = (moved.select("a", F.col("low").alias("b"))
                 .unionAll(moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .distinct().checkpoint())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _confirmed(sets: DataFrame, pairs: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y")).cast("long")
    return (pairs.join(a, "a").join(b, "b")
            .select("a", "b", (F.size("x") + F.size("y")).cast("long").alias("sum"), both.alias("both"))
            .where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * similarity).select("a", "b").distinct())


def _shared_shingles(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """What each node has in common with any other: the number of such shingles, ``common``, and a bit for each.

    The bits are 64 times ``_WORDS``, in the array ``bits``. A bit that one node has and another lacks is a
    shingle that they do not share.
    """
    rows = sets.join(nodes, "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    several = (rows.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"))
               .where("low < high").select("shingle"))
    bit = F.expr("shiftleft(1L, cast(pmod(shiftright(shingle, 8), 64) as int))")
    words = [F.coalesce(F.bit_or(F.when(F.pmod("shingle", F.lit(_WORDS)) == i, bit)), F.lit(0)).alias(f"w{i}")
             for i in range(_WORDS)]
    return (rows.join(several, "shingle").groupBy("node").agg(F.count("*").alias("common"), *words)
            .select("node", "common", F.array(*(f"w{i}" for i in range(_WORDS))).alias("bits")))


def _most_overlap(common: Column, bits: Column, other_bits: Column) -> Column:
    """The most shingles that a node can share with another, by the bits that the other lacks."""
    lacking = [F.bit_count(F.get(bits, F.lit(i)).bitwiseAND(F.bitwise_not(F.get(other_bits, F.lit(i))))) for i in range(_WORDS)]
    return common - reduce(add, lacking)


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members, with their ``component``, of the buckets that hold more than one group."""
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    return placed.join(apart, "bucket")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row a document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of ``similarity`` per cent or more;
    ``component_id`` is the smallest identifier reachable over links, and the document that has it is kept.
    Null and empty texts, and texts of white space, have no shingles and are linked with nothing, not even with
    each other. Rows that repeat an identifier are one document. A row without an identifier is linked with
    nothing and kept, with a null component.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = texts.select("doc_id").schema.add("n_shingles", "long").add("s1", "long").add("s2", "long").add("buckets", LONGS)
    folder = scratch_path(spark, "near")
    texts.mapInArrow(_sign(shingle_words, bands, band_rows), schema).write.parquet(f"{folder}/signed")
    signed = spark.read.schema(schema).parquet(f"{folder}/signed")

    # a node is the smallest document of a shingle set
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = linkable.groupBy("s1", "s2").agg(F.min("doc_id").alias("node"))
    nodes = (linkable.join(sets, ["s1", "s2"]).where("doc_id = node")
             .select("node", "n_shingles", F.explode("buckets").alias("bucket")))
    smallest = nodes.groupBy("bucket").agg(F.min("node").alias("anchor"), F.max("node").alias("other")).where("anchor < other")
    nodes.join(smallest.select("bucket", "anchor"), "bucket").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    # the full sets of the nodes that share any bucket
    of_nodes = (texts.withColumnRenamed("doc_id", "node").join(shared.select("node").distinct(), "node", "left_semi")
                .mapInArrow(_sets(shingle_words), T.StructType([shared.schema["node"], T.StructField("shingles", LONGS)])))
    of_nodes.write.parquet(f"{folder}/sets")
    full = spark.read.schema(of_nodes.schema).parquet(f"{folder}/sets")

    sized = F.least("n", "n_shingles") * 100 >= F.greatest("n", "n_shingles") * similarity
    anchors = shared.where("node = anchor").select("bucket", F.col("n_shingles").alias("n")).dropDuplicates(["bucket"])
    pairs = (shared.where("node <> anchor").join(anchors, "bucket").where(sized)
             .select(F.col("anchor").alias("a"), F.col("node").alias("b")).distinct().checkpoint())
    links = _confirmed(full, pairs, similarity).checkpoint()
    groups = components(links)

    # an overlap of sets x and y at the threshold s is s / (1 + s) of their summed sizes, and s of either size at least
    members = _apart(shared, groups).checkpoint()
    common = _shared_shingles(full, members.select("node").distinct())
    left = members.join(common, "node").where(F.col("common") * 100 >= F.col("n_shingles") * similarity)
    right = left.select("bucket", F.col("node").alias("b"), F.col("n_shingles").alias("n"), F.col("component").alias("other"),
                        F.col("common").alias("c"), F.col("bits").alias("o"))
    overlap = F.least(_most_overlap(F.col("common"), F.col("bits"), F.col("o")),
                      _most_overlap(F.col("c"), F.col("o"), F.col("bits")))
    enough = overlap * (100 + similarity) >= (F.col("n") + F.col("n_shingles")) * similarity
    own = left["bucket"] == right["bucket"]
    rest = (left.join(right, own & (F.col("component") < F.col("other")) & sized & enough)
            .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
            .join(pairs, ["a", "b"], "left_anti").checkpoint())
    more = _confirmed(full, rest, similarity).checkpoint()
    if not more.isEmpty():
        groups = components(links.unionAll(more))

    labels = sets.join(groups, "node", "left").select("s1", "s2", F.coalesce("component", "node").alias("component"))
    in_set = signed.select("doc_id", "n_shingles", "s1", "s2").join(labels, ["s1", "s2"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return in_set.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))
