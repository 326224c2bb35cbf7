"""Collocations, hard negatives and source mixtures against brute force, on small tables made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest

from auditlens.llm import collocations, hard_negatives, mixing

ODD_TEXTS = [None, "", " \t ", "...", "One,two", "x" * 5000, "Ünï x Ünï x", "A\x0bB\x00C\x85D a\tb"]


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns whose names also occur inside the operators."""
    return spark.createDataFrame([(*row, -1, "a", "b") for row in rows],
                                 "doc_id long, text string, lang string, source string, size long, word string, `range` string")


def phrases_by_brute_force(rows, least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        ranked = []
        for phrase, a in found.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(100 * b >= 50 * a and b >= least and len(longer) == 3 and phrase in (longer[:2], longer[1:])
                   for longer, b in found.items() if len(phrase) == 2):
                continue
            cuts = [(1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("block", [12 << 20, 300])
def test_collocations_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    rng = random.Random(5)
    vocabulary = ["the"] * 12 + ["new", "york", "city", "Of", "é", "ﬁ", "z z"]
    rows = [(i, text, None, None) for i, text in enumerate(ODD_TEXTS)]
    for i in range(300):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", "", ",", ".", "\n"]) for _ in range(rng.randrange(1, 60))]
        if i % 3 == 0:
            words += ["new", "york", "city"]
        rows.append((i, rng.choice([" ", "  ", "\t"]).join(words), rng.choice(["en", "fr", None, "und"]), "s"))
    for top in (8, 2000):
        found = collocations.collocations(documents(spark, rows), top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == phrases_by_brute_force(rows, 10, top)


def test_collocations_of_rare_words_and_an_empty_table(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
    assert collocations.collocations(documents(spark, [(i, t, "en", None) for i, t in enumerate(ODD_TEXTS)])).count() == 0


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for m, k, n, size in ((1, 1, 1, 9), (97, 65, 131, 1 << 10), (64, 128, 70, 1 << 27), (40, 0, 50, 5), (33, 200, 3, 1 << 20)):
        a, b = rng.integers(-size, size, (m, k)), rng.integers(-size, size, (k, n))
        assert (hard_negatives.multiply(a, b) == a @ b).all()


def negatives_by_brute_force(rows, is_anchor):
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
              if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, vector in usable:
        if not is_anchor(i):
            continue
        others = sorted((-score(vector, v), j, other) for j, other, v in usable if j != i)
        for positive, j, _ in [x for x in others if x[2] == label][:5]:
            near = [x for x in others if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive][:5]
            out += [(i, j, rank, k, -positive, -s) for rank, (s, k, _) in enumerate(near, 1)]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", 7) for row in rows], "vec_id long, label int, embedding array<float>, id string, score long")


@pytest.mark.parametrize("cells", [1 << 22, 1])
def test_hard_negatives_match_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(hard_negatives, "BLOCK_CELLS", cells)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 40))
    rows = []
    for i in range(900):
        # coarse components make ties; vectors lie around centres that two labels share
        vector = np.round((centres[i % 6] + rng.normal(size=40) * 0.4) * 2) / 8
        rows.append((i, i // 6 % 3, [float(x) for x in vector]))
    rows += [(1000, None, [1.0] * 40), (1010, 1, None), (1020, 1, [1.0, None]), (1030, 1, [float("nan")] * 40), (1040, 1, [float("inf")]),
             (1050, 9, rows[0][2]), (1060, 2, []), (1070, 2, [0.5] * 3), (1080, 1, [-1.0] * 40), (None, 1, rows[1][2])]
    found = hard_negatives.hard_negatives(vectors(spark, rows), "vec_id % 10 = 0")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = negatives_by_brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_few_and_repeated_vectors(spark):
    assert hard_negatives.hard_negatives(vectors(spark, []), "vec_id % 10 = 0").count() == 0
    alone = [(10, 1, [1.0]), (11, 2, [1.0])]
    assert hard_negatives.hard_negatives(vectors(spark, alone), "vec_id % 10 = 0").count() == 0
    rows = [(10, 1, [1.0]), (10, 1, [1.0]), (11, 1, [1.0]), (12, 2, [0.9]), (12, 2, [0.9])]
    found = hard_negatives.hard_negatives(vectors(spark, rows), "vec_id % 10 = 0").collect()
    assert sorted(map(tuple, found)) == [(10, 11, 1, 12, 65536, 58880), (10, 11, 2, 12, 65536, 58880)]


def targets_by_brute_force(sizes, weights, total, epochs):
    targets, full = {}, set()
    while True:
        left = total - sum(epochs * sizes[s] for s in full)
        share = sum(weights[s] for s in sizes if s not in full)
        targets = {s: epochs * sizes[s] if s in full else left * weights[s] / share for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > epochs * sizes[s]}
        if not above:
            return targets
        full |= above


MIXED = [(i, " ".join(["Word"] * (i * 7 % 50)), None, source) for i, source in enumerate(
    ["big"] * 300 + ["é"] * 10 + ["a"] * 2 + [None] * 5 + ["z"] * 30 + [""] * 3 + ["none"])] + [
    (1000, None, None, "nulls"), (1001, " \n", None, "nulls"), (5, "w " * 30, None, "big"), (5, "w " * 30, None, "big"), (None, "a b", None, "big")]


def test_mixture_meets_its_targets(spark):
    docs = documents(spark, MIXED)
    rows = mixing.mixture(docs, mixing.cyclic_weights(docs), carry=["source"]).collect()
    assert len(rows) == len(MIXED)
    sizes = collections.Counter()
    for _, text, _, source in MIXED:
        sizes[source] += len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    expected = targets_by_brute_force(sizes, {s: k % 3 + 1 for k, s in enumerate(names)}, sum(sizes.values()), 3)
    taken = collections.Counter()
    for row in rows:
        taken[row.source] += row.taken
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row["size"]
        assert math.isclose(row.target, expected[row.source], abs_tol=1e-6)
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    assert max(expected[s] / sizes[s] for s in sizes if sizes[s]) == 3
    # no document of a source is taken a whole time more often than another, and reruns on other partitions agree
    for source in sizes:
        epochs = [row.taken / row["size"] for row in rows if row.source == source and row["size"]]
        assert not epochs or max(epochs) - min(epochs) <= 1
    again = mixing.mixture(docs.repartition(5), mixing.cyclic_weights(docs), carry=["source"]).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixed_documents_hold_the_words_the_mixture_takes(spark):
    docs = documents(spark, MIXED)
    weights = spark.createDataFrame([("big", 1.0), ("z", 2.5), (None, 1.0), ("unknown", 9.0), ("é", None)], "source string, weight double")
    plan = mixing.mixture(docs, weights, total=900, max_epochs=2, carry=["source"]).collect()
    mixed = mixing.mixed_documents(docs, weights, total=900, max_epochs=2)
    assert mixed.columns == docs.columns
    words = collections.Counter()
    for row in mixed.collect():
        words[row.source] += len(row.text.split())
    planned = collections.Counter()
    for row in plan:
        planned[row.source] += row.taken
    assert +planned == words and set(words) == {"big", "z", None}
    assert abs(sum(words.values()) - 900) <= 2


def test_mixture_of_an_empty_table_and_of_empty_texts(spark):
    for rows in ([], [(1, None, None, None), (2, "", None, "a")]):
        docs = documents(spark, rows)
        found = mixing.mixture(docs, mixing.cyclic_weights(docs)).collect()
        assert [(r["size"], r.target, r.taken) for r in found] == [(0, 0.0, 0)] * len(rows)
