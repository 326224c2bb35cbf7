"""Packing, benchmark overlap, licences, personal data and the classifiers, on small rows made up for the tests."""

import collections
import os
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditlens.llm import decontamination, licenses, packing, personal_data, quality, toxicity

COLUMNS = "doc_id long, text string, source string, ids string, window long, score double"


def corpus(spark, texts, source=lambda i: "s"):
    """Documents with further columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, source(i), "x", 7, 0.5) for i, t in texts], COLUMNS)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a  b\n\n c \n"), (4, "a  b\n\n c \n"), (5, "long " * 20_000), (None, "no id"), (6, "ſ é 漢字 \u0085 x")]


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijk", k=rng.randrange(2, 8))) for _ in range(n))


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = ODD + [(100 + k, sentence(k, 5 + 40 * (k % 7))) for k in range(80)]
    pieces = packing.pack(corpus(spark, documents, lambda i: None if i is None else f"s{i % 3}"), sequence_tokens=64, window_sequences=8).collect()
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_document[p.doc_id].append((p.start, np.frombuffer(p.ids, np.uint32).tolist(), p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    copies = collections.Counter(i for i, _ in documents)
    for i, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        found = sorted(by_document[i])[::copies[i]]
        assert [x for _, part, _ in found for x in part] == ids and found[0][2] == len(ids)
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64


def test_packing_holds_the_target_mixture_in_every_window(spark):
    documents = [(k, sentence(k, 30)) for k in range(400)]
    shares = {"a": 0.75, "b": 0.25}
    pieces = packing.pack(corpus(spark, documents, lambda i: "ab"[i % 2]), shares=shares, sequence_tokens=128, window_sequences=16)
    windows = collections.defaultdict(collections.Counter)
    for p in pieces.select("source", "length", (F.col("sequence_id") / 2**32).cast("long").alias("window")).collect():
        windows[p.window][p.source] += p.length
    sent = collections.Counter()
    for window in sorted(windows)[:8]:  # while both sources last
        sent.update(windows[window])
        for source, share in shares.items():
            assert 0 <= (window + 1) * 2048 * share - sent[source] < 200  # what is carried is less than a document


def test_packing_an_empty_table(spark):
    assert packing.pack(corpus(spark, [])).count() == 0


def expected_overlap(documents, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for i, t in items:
        w = split(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[k:k + n])].add(i)
    out = []
    for i, t in documents:
        w, hit, found = split(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        out.append((i, len(w), len(hit), sorted(str(x) for x in found if x is not None), bool(hit)))
    return sorted(out, key=str)


def test_benchmark_overlap_matches_brute_force(spark):
    items = [(1, sentence(1, 25)), (2, sentence(1, 25)), (3, "Three short words"), (4, "one"), (5, None), (6, "?!"), (7, sentence(2, 10)), (7, sentence(2, 10)), (None, sentence(3, 12))]
    long = sentence(1, 25).split()
    documents = ODD + [(10, "x " + " ".join(long[3:14]).upper() + "; y"), (11, " ".join(long[3:12])), (12, "THREE, short\nwords three short words"), (13, "One é one."),
                       (14, sentence(2, 10) + " " + sentence(1, 25)), (15, sentence(3, 12)), (16, sentence(2, 10) + " " + sentence(1, 25)), (17, "short words three")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_overlap(corpus(spark, documents), benchmark).collect()
    assert sorted(map(tuple, rows), key=str) == expected_overlap(documents, items)
    assert decontamination.benchmark_overlap(corpus(spark, []), benchmark).count() == 0
    assert decontamination.benchmark_overlap(corpus(spark, documents), benchmark.limit(0)).where("contaminated").count() == 0


def test_licenses_are_found_in_any_spelling(spark):
    mit = dict.fromkeys(licenses.TEXTS["MIT"])
    pasted = "The MIT Licence\n\nCopyright (c) 2020 Somebody\n\n" + re.sub(r"\s+", " ", list(mit)[0]).replace("Software", "SOFTWARE")
    documents = ODD + [(10, "Some text.\n// licenced under the Apache Licence, Version 2.0\nMore."), (11, pasted), (12, "We spoke of the MIT License at length."), (13, "Copyright 2020 Somebody")]
    rows = {(r.doc_id, r.license_id, r.line) for r in licenses.license_matches(corpus(spark, documents)).collect()}
    assert {(10, "Apache-2.0", 1), (11, "MIT", None)} <= rows
    assert {r[0] for r in rows} == {10, 11}
    own = spark.createDataFrame([("in-house", "Do what you like")], "license_id string, text string")
    found = licenses.license_matches(corpus(spark, [(1, "DO what you like!"), (2, "do what you like\n"), (3, "do")]), own)
    assert sorted((r.doc_id, r.line) for r in found.collect() if r.line is not None) == [(1, 0), (2, 0)]


def test_full_licenses_and_file_headers_are_found(spark):
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"]
    documents = [(k, (licenses._FOLDER / f"{name}.txt").read_text()) for k, name in enumerate(names)]
    header = """# Copyright 2020 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0

import os"""
    documents += [(10, header), (11, "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n" + licenses.TEXTS["BSD-3-Clause"][0])]
    rows = {(r.doc_id, r.license_id, r.line) for r in licenses.license_matches(corpus(spark, documents)).collect()}
    assert {(k, name, None) for k, name in enumerate(names)} | {(10, "Apache-2.0", 2), (11, "BSD-3-Clause", None)} <= rows


BASE = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]")


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    valid = (lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")), lambda m: 14 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m)),
             lambda m: 10 <= len(digits(m)) <= 15)
    return sorted((m.start(), k, m.end()) for k, pattern in enumerate(BASE) for m in re.finditer(pattern, text) if valid[k](m[0]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["@", ".", "+", "-", " ", "(", "a", "Bc", "1", "25", "256", "4111 1111 1111 1111", "555", "x@y.z", "10.0.0.1", "İ", "é", "\n", "://"]), max_size=25).map("".join))
def test_base_spans_equal_the_patterns(text):
    """Made-up mixtures of the characters that the parsers look at."""
    found = personal_data.find_spans(text, personal_data.anchors())
    assert [s for s in found if s[1] < 4] == base_spans(text)


def test_personal_data_in_documents(spark):
    # made-up people, numbers and credentials
    text = "Ann (ann@mail.example, +1 499 555 0100) pays with 4111-1111-1111-1111 from 10.1.2.3.\nlogin: https://ann:pw@db.example/x account no: 12345678-9"
    rows = {r.doc_id: r.spans for r in corpus(spark, [*ODD, (10, text)]).select("doc_id", personal_data.personal_spans(F.col("text")).alias("spans")).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in rows[10]] == [
        ("email", "ann@mail.example"), ("phone", "+1 499 555 0100"), ("card", "4111-1111-1111-1111"), ("ip", "10.1.2.3"),
        ("url", "https://ann:pw@db.example/x"), ("email", "pw@db.example"), ("account", "12345678-9")]
    assert all(not rows[i] for i in (1, 2, 3, 4, 5, 6))


def test_identifiers_in_their_usual_forms():
    # made-up numbers and credentials
    cases = {"IBAN: DE89 3704 0044 0532 0130 00 is ours": "DE89 3704 0044 0532 0130 00", "IBAN DE89370400440532013000.": "DE89370400440532013000",
             "account number 12345678": "12345678", "SSN 123-45-6789": "123-45-6789", "Passport No. C1234567": "C1234567",
             "password: hunter!x and": "hunter!x", 'secret="open, sesame"': "open, sesame", "the account holders-of-old": None, "token ring": None}
    for text, value in cases.items():
        found = [text[start:end] for start, kind, end in personal_data.find_spans(text, personal_data.anchors()) if kind == 5]
        assert found == ([value] if value else [])


def labelled(spark, texts, column):
    return spark.createDataFrame([(i, int(y)) for i, _, y in texts] + [(0, None), (None, 1), (-5, 1)], f"doc_id long, {column} int")


def test_toxicity_recognises_misspelt_insults(spark):
    # made-up insults in made-up sentences
    insults = ["blorgface", "snarkwit", "grumblenut"]
    rng = random.Random(5)
    texts = [(k, sentence(k, 40) + (" " + rng.choice(insults) + " " if k % 3 == 0 else " ") + sentence(-k, 20), k % 3 == 0) for k in range(1, 400)]
    documents = corpus(spark, [(i, t) for i, t, _ in texts])
    model = toxicity.train(documents, labelled(spark, texts, "toxic"))
    fresh = [sentence(10_000 + k, 60) for k in range(60)]
    assert (model.score(fresh) < 0.5).mean() > 0.9
    assert (model.score([f + " you blorgfaces " + f for f in fresh]) >= 0.5).mean() > 0.9
    long = " ".join(fresh * 40)
    assert model.score([long + " blorgface " + long], block_chars=20_000)[0] > 0.5
    scores = corpus(spark, ODD).select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert len(scores) == len(ODD) and all(0 <= r.s <= 1 for r in scores)


def test_quality_recognises_junk(spark):
    texts = [(k, sentence(k, 60) if k % 2 else sentence(k, 60).replace(" ", "$$ ").upper(), k % 2) for k in range(1, 300)]
    documents = corpus(spark, [(i, t) for i, t, _ in texts])
    model = quality.train(documents, labelled(spark, texts, "quality"))
    fresh = [sentence(10_000 + k, 80) for k in range(50)]
    assert (model.score(fresh) >= 0.5).mean() > 0.95
    assert (model.score([f.replace(" ", "$$ ").upper() for f in fresh]) < 0.5).mean() > 0.95
    assert np.allclose(model.score(fresh), model.score(fresh, block_chars=10**9))
    scores = corpus(spark, ODD).select("doc_id", quality.quality(F.col("text"), model).alias("s")).collect()
    assert len(scores) == len(ODD) and all(0 <= r.s <= 1 for r in scores)


def test_classifiers_without_usable_labels(spark):
    nothing = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    documents = corpus(spark, ODD)
    assert toxicity.train(documents, nothing).score(["", "x"]).tolist() == [0.5, 0.5]
    assert quality.train(documents, nothing).score(["", "x"]).tolist() == [0.5, 0.5]
    one_class = spark.createDataFrame([(4, 1, 1), (5, 1, 1)], "doc_id long, toxic int, quality int")
    assert (toxicity.train(documents, one_class).score(["", "x"]) > 0.5).all()


def test_long_runs_of_blanks_are_encoded_like_the_tokenizer_does():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = packing.encoder(file.read())
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 2_000_000 + "word", "a" + "\n" * 150_000 + "\nb" + " \t" * 60_000, "x" + "\u2003" * 100_001 + "'s", " " * 100_000, "\x1c" * 100_001):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_many_small_sources_fill_all_windows_alike(spark):
    documents = [(k, sentence(k, 20)) for k in range(2000)]
    pieces = packing.pack(corpus(spark, documents, lambda i: f"site{i}"), sequence_tokens=128, window_sequences=16)
    sizes = collections.Counter()
    for p in pieces.select("length", (F.col("sequence_id") / 2**32).cast("long").alias("window")).collect():
        sizes[p.window] += p.length
    assert len(sizes) >= sum(sizes.values()) // 2048
    assert max(sizes.values()) < 2 * 2048
