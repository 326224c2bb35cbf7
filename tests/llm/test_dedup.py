"""Exact, line, span and near deduplication against brute force, on small corpora made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from auditlens.llm import exact_dedup, line_dedup, near_dedup, span_dedup

COLUMNS = "doc_id long, text string, source string, n_lines long, h1 string, line string, `from` string"


def corpus(spark, texts):
    """Documents with further columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, "s", -1, "x", "y", "z") for i, t in texts], COLUMNS)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One line only here."), (5, "One line only here."), (5, "One line only here."),
       (6, "x" * 200_000), (7, "Ünïcode – ſtays as it is.\n\nOne line only here."), (None, "One line only here."), (8, "a\nb\na\nb")]


def words(seed, n):
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(4000)}" for _ in range(n)]


def test_exact_duplicates_match_brute_force(spark):
    groups = collections.defaultdict(list)
    for i, t in ODD:
        groups[t or ""].append(i)
    for keep, best in (("smallest", min), ("largest", max)):
        rows = exact_dedup.exact_duplicates(corpus(spark, ODD), keep=keep, fan_in=3).collect()
        expected = []
        for i, t in ODD:
            ids = [x for x in groups[t or ""] if x is not None]
            expected.append((i, best(ids), len(groups[t or ""]), i == best(ids), hashlib.sha256((t or "").encode()).hexdigest()))
        assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_operators_accept_an_empty_table(spark):
    empty = corpus(spark, [])
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert span_dedup.repeated_spans(empty).count() == 0
    assert span_dedup.drop_repeated_spans(empty).count() == 0
    assert near_dedup.near_duplicates(empty).count() == 0


def without_repeated_lines(documents):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for i, t in documents:
        for line in (t or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                holders[key(line)].add(i)
    out = []
    for i, t in documents:
        lines = (t or "").split("\n")
        kept = [x for x in lines if i is None or not holders.get(key(x)) or min(holders[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines_match_brute_force(spark, batches):
    rng = random.Random(7)
    lines = [" ".join(words(k, 4)) for k in range(30)] + ["short", "", "  Padded Line of Words \t", "padded line of words"]
    documents = ODD + [(100 + k, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for k in range(60)]
    cleaned = line_dedup.drop_repeated_lines(corpus(spark, documents), batches=batches, counts="c")
    rows = cleaned.select("doc_id", "text", "c.n_lines", "c.n_dropped").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(without_repeated_lines(documents), key=str)
    assert cleaned.columns[:-1] == corpus(spark, []).columns
    assert cleaned.where("n_lines <> -1").count() == 0  # the caller's own column of that name is untouched


def test_line_runs_clean_a_later_delivery_against_earlier_ones(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path))
    lines = lambda rows: spark.createDataFrame(rows, "doc_id long, h1 long, h2 long")
    assert runs.add(lines([(1, 5, 5), (2, 5, 5), (2, 6, 6)])).collect() == [(5, 5, 1)]
    for k in range(4):
        runs.add(lines([(10 + k, 100 + k, 0)]))
    assert sum(map(len, runs.levels)) <= 3  # compacted
    later = line_dedup.LineRuns(spark, str(tmp_path), runs.levels)
    assert sorted(later.add(lines([(20, 6, 6), (20, 102, 0), (20, 7, 7)])).collect()) == [(6, 6, None), (102, 0, None)]


def without_repeated_sentences(documents):
    """Each text without the sentences that a repeated span covers, by comparing spans word for word."""
    texts = {i: re.findall(r"\S+\s*", t) for i, t in documents}
    spans = []
    for i, parts in sorted(texts.items()):
        opens = [k for k in range(len(parts)) if k == 0 or parts[k - 1].strip()[-1] in ".!?" or "\n" in parts[k - 1]] + [len(parts)]
        count = len(opens) - 1
        fits = lambda a, b: b - a >= span_dedup.SPAN_SENTENCES and opens[b] - opens[a] >= span_dedup.SPAN_WORDS
        whole = {(a, b) for a in range(count) for b in range(a + 1, count + 1) if fits(a, b)}
        least = {(a, b) for a, b in whole if (a, b - 1) not in whole or (a + 1, b) not in whole} or {(0, count)}
        spans += [(tuple(w.strip().lower() for w in parts[opens[a]:opens[b]]), i, opens[a], opens[b]) for a, b in sorted(least)]
    seen, covered = set(), collections.defaultdict(set)
    for key, i, start, end in spans:
        if key in seen:
            covered[i] |= set(range(start, end))
        seen.add(key)
    return {i: "".join(p for k, p in enumerate(parts) if k not in covered[i]) for i, parts in texts.items()}


def test_repeated_sentences_match_brute_force(spark):
    rng = random.Random(3)
    sentences = [" ".join(words(k, rng.randrange(1, 14))) + rng.choice([".", "!", "?", "\n"]) for k in range(40)]
    documents = []
    for k in range(80):
        at = rng.randrange(36)
        passage = sentences[at:at + rng.randrange(1, 9)]
        own = [" ".join(words(1000 + 10 * k + j, 9)) + "." for j in range(4)]
        documents.append((k, " ".join([*own[:2], *passage, *own[2:], *(passage if k % 9 == 0 else [])])))
    documents += [(80, documents[3][1]), (81, "Short text."), (82, "short  TEXT."), (83, "Short text. And more.")]
    cleaned = {r.doc_id: r.text for r in span_dedup.drop_repeated_spans(corpus(spark, documents)).collect()}
    expected = without_repeated_sentences(documents)
    assert cleaned == expected
    assert sum(t != expected[i] for i, t in documents) > 20 and expected[80] == "" == expected[82]


def test_repeated_passages_are_found_without_sentences(spark):
    inside = lambda k, passage: " ".join([*words(k, 40), *passage, *words(k + 1, 40)])
    texts = [(k, inside(100 * k, words(k // 2, 80))) for k in range(1, 40)]  # each passage stands in two documents
    found = {r.doc_id: r for r in span_dedup.repeated_spans(corpus(spark, texts)).collect()}
    assert set(found) == {k for k, _ in texts if k % 2 and k > 1}
    assert all(r.source_doc_id == i - 1 and r.first_word >= 40 and r.first_word + r.n_words <= 120 for i, r in found.items())


def test_odd_texts_keep_what_they_do_not_repeat(spark):
    rows = span_dedup.drop_repeated_spans(corpus(spark, ODD)).select("doc_id", "text", "n_lines").collect()
    expected = [(i, "" if i == 5 else t or "", -1) for i, t in ODD]  # a copy of document 4
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def expected_components(documents, size, percent):
    sets = {}
    for i, t in documents:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] < component[b]:
                    component[b], changed = component[a], True
    return sorted((i, len(sets[i]), component[i], component[i] == i) for i in sets)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    documents = [(1, None), (2, ""), (3, " \n"), (4, "two words"), (5, "Two\tWORDS"), (6, "other words")]
    for group in range(6):
        text = words(group, 120)
        for copy in range(25):
            edited = list(text)
            for _ in range(rng.randrange(0, 9)):
                edited[rng.randrange(len(edited))] = f"new{rng.randrange(10**6)}"
            documents.append((100 * (group + 1) + copy, " ".join(edited)))
    rows = near_dedup.near_duplicates(corpus(spark, documents), shingle_words=4).collect()
    assert sorted(map(tuple, rows)) == expected_components(documents, 4, 80)


def test_near_duplicates_of_repeated_and_missing_identifiers(spark):
    rows = near_dedup.near_duplicates(corpus(spark, ODD)).collect()
    found = {(r.doc_id, r.component_id, r.kept) for r in rows}
    assert len(rows) == len(ODD)
    assert {(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False), (None, None, True)} <= found


def test_components_of_chains_stars_and_cycles(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 150)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    random.Random(1).shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {r.node: r.component for r in near_dedup.components(df).collect()}
    assert found == {**{k: 1 for k in range(2, 61)}, **{k: 100 for k in range(101, 150)}, 201: 200, 202: 200}


def test_superminhash_estimates_similarity_and_ignores_block_borders():
    rng = np.random.default_rng(0)
    shared, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (600, 200, 200))
    sets = [np.sort(np.concatenate([shared, a])), np.sort(np.concatenate([shared, b]))]
    of, shingles = np.repeat([0, 1], 800), np.concatenate(sets)
    signature = near_dedup.superminhash(of, shingles, 2, 500)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.08
    assert (near_dedup.superminhash(of, shingles, 2, 500, block=37) == signature).all()
