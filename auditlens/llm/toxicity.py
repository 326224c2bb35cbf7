"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams (with marks at both ends) and its own whole form; its vector is
the mean of their embeddings. The words of a phrase are averaged and a linear softmax turns that mean into a
logit. Embeddings and softmax are trained together, so a misspelt or inflected insult that was never seen
shares most of its n-grams, and so its vector, with the ones that were.

A document is read whole: its distinct words, in the order they first appear, form phrases of
``PHRASE_WORDS``, and the document's logit is their average weighted towards the most toxic ones. One insult
in a book thus counts as much as one in a note, and a word repeated a thousand times counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.labels import blocks, fitted, labelled_sample, slices

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
PHRASE_WORDS = 2
SHARPNESS = 3.0
# The most labelled documents of each class a model is fitted on; scoring has no such bound.
SAMPLE_PER_CLASS = 1200
# An n-gram is learned when it occurs in this many of the sample's distinct words and documents, or more.
LEAST_SEEN = 40

_EDGE = 1  # code point that marks where a word starts and ends; a control character, never inside a word
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased texts' code points, one text after another, and where each text starts (with the end)."""
    lowered = [t.lower() for t in texts]
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in lowered], out=starts[1:])
    joined = "\n".join(lowered) + "\n" if lowered else ""
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


# Letters: ASCII letters and everything beyond ASCII that is not a general punctuation mark or space.
_ASCII_LETTER = np.zeros(128, bool)
_ASCII_LETTER[97:123] = True


def _is_letter(points: np.ndarray) -> np.ndarray:
    return np.where(points < 128, _ASCII_LETTER[np.minimum(points, 127)],
                    (points >= 0xC0) & ((points < 0x2000) | (points >= 0x2070)))


@dataclass
class WordGrams:
    """The words of some texts: each word's n-gram buckets lie together, at ``first[i]:first[i + 1]``."""

    grams: np.ndarray
    first: np.ndarray
    text: np.ndarray


def word_grams(texts: list[str]) -> WordGrams:
    """Every word of every text as the buckets of its n-grams."""
    points, starts = code_points(texts)
    letter = _is_letter(points)
    edge = np.diff(letter.astype(np.int8), prepend=0)
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(begin):
        return WordGrams(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64))
    size = end - begin
    # words laid out one after another, each between two edge marks
    first = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size + 2, out=first[1:])
    laid = np.full(first[-1], _EDGE, np.uint64)
    of_letter = np.flatnonzero(letter)
    laid[np.arange(len(of_letter)) + 2 * np.repeat(np.arange(len(size)), size) + 1] = points[of_letter]
    left = np.repeat(first[1:], size + 2) - np.arange(first[-1])  # characters from here to the word's end
    # one slot a position and size; the whole word takes the slot of its first position
    slots = np.full((first[-1], len(GRAM_SIZES) + 1), -1, np.int64)
    rolling = np.zeros(first[-1], np.uint64)
    padded = np.concatenate([laid, np.zeros(max(GRAM_SIZES), np.uint64)])
    for n in range(1, max(GRAM_SIZES) + 1):
        rolling = (rolling + padded[n - 1:n - 1 + first[-1]]) * _FACTOR
        rolling ^= rolling >> np.uint64(29)
        if n in GRAM_SIZES:
            fits = left >= n
            slots[fits, GRAM_SIZES.index(n)] = ((rolling[fits] * _FACTOR) >> np.uint64(40)).astype(np.int64) % BUCKETS
    place = (np.arange(first[-1]) - np.repeat(first[:-1], size + 2)).astype(np.uint64)
    whole = np.add.reduceat((laid + np.uint64(7)) * (place * np.uint64(2) + np.uint64(1)) * _FACTOR ** np.uint64(3), first[:-1])
    slots[first[:-1], -1] = ((whole ^ (whole >> np.uint64(31))) * _FACTOR >> np.uint64(40)).astype(np.int64) % BUCKETS
    flat = slots.ravel()
    used = flat >= 0
    counts = np.add.reduceat(used.reshape(slots.shape).sum(1), first[:-1])
    bounds = np.zeros(len(size) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return WordGrams(flat[used], bounds, np.searchsorted(starts, begin, side="right") - 1)


def _distinct_words(words: WordGrams) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's first occurrence of every distinct word, in reading order, and the words' hashes."""
    if not len(words.text):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    form = np.add.reduceat((words.grams.astype(np.uint64) + np.uint64(3)) ** np.uint64(3), words.first[:-1])
    in_text = form * np.uint64(0x100000001B3) + words.text.astype(np.uint64) * _FACTOR
    first = np.sort(np.unique(in_text, return_index=True)[1])
    return first, form[first]


def _phrase_starts(text: np.ndarray) -> np.ndarray:
    """Where each phrase starts, given the text of every distinct word in reading order."""
    new_text = np.diff(text, prepend=-1) != 0
    starts = np.flatnonzero(new_text)
    place = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
    return np.flatnonzero(new_text | (place % PHRASE_WORDS == 0))


def _pool(logits: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, their pooled logits, and each phrase's weight; ``text`` is sorted."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    size = np.diff(np.append(first, len(text)))
    weight = np.exp(SHARPNESS * (logits - np.repeat(np.maximum.reduceat(logits, first), size)))
    weight /= np.repeat(np.add.reduceat(weight, first), size)
    return text[first], np.add.reduceat(weight * logits, first), weight


@dataclass
class ToxicityModel:
    """What scoring needs of the trained embeddings: each n-gram's share of the logit, and the bias."""

    gram_logits: np.ndarray
    bias: float

    def score(self, texts: list[str], block_chars: int = 500_000) -> np.ndarray:
        """Probability (0 to 1) that each text is toxic; an empty text gets that of a text without cues."""
        logits = np.full(len(texts), self.bias)
        pieces, owner = slices(texts, block_chars)
        found, of_text = [], []
        for part in blocks(pieces, block_chars):
            words = word_grams(pieces[part])
            kept, _ = _distinct_words(words)
            if not len(kept):
                continue
            means = np.add.reduceat(self.gram_logits[words.grams], words.first[:-1]) / np.diff(words.first)
            text = words.text[kept]
            phrases = _phrase_starts(text)
            found.append(np.add.reduceat(means[kept], phrases) / PHRASE_WORDS + self.bias)
            of_text.append(owner[part][text[phrases]])
        if found:
            text, pooled, _ = _pool(np.concatenate(found), np.concatenate(of_text))
            logits[text] = pooled
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class _Adam:
    """Adam steps for one array."""

    def __init__(self, rate: float) -> None:
        self.rate, self.step, self.mean, self.square = rate, 0, 0.0, 0.0

    def __call__(self, value: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        self.step += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient * gradient
        scale = np.sqrt(self.square / (1 - 0.99 ** self.step)) + 1e-8
        return (value - self.rate * (self.mean / (1 - 0.9 ** self.step)) / scale).astype(np.float32)


def fit(texts: list[str], labels: np.ndarray, epochs: int = 30, rate: float = 0.1, seed: int = 0) -> ToxicityModel:
    """Train embeddings and softmax together on whole labelled texts.

    With no text, or a single class, the model scores everything at the (smoothed) share of toxic labels.
    """
    share = (float(np.sum(labels)) + 0.5) / (len(labels) + 1)
    constant = ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return constant
    forms, text, grams, sizes = _vocabulary(texts)
    if not len(forms):
        return constant
    # every distinct word once, with the n-grams seen often enough to be learned
    _, source, word = np.unique(forms, return_index=True, return_inverse=True)
    laid = np.append(0, np.cumsum(sizes))[source]
    size = sizes[source]
    grams = grams[np.repeat(laid - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())]
    seen = np.bincount(grams, weights=np.repeat(np.bincount(word), size), minlength=BUCKETS)
    learned = np.flatnonzero(seen >= min(LEAST_SEEN, max(2, len(texts) // 25)))
    if not len(learned):
        return constant
    row = np.full(BUCKETS, -1, np.int32)
    row[learned] = np.arange(len(learned))
    use = row[grams] >= 0
    gram, of_word = row[grams[use]], np.repeat(np.arange(len(source), dtype=np.int32), size)[use]
    del grams, use
    word_first = np.flatnonzero(np.diff(of_word, prepend=-1))
    by_gram = np.argsort(gram, kind="stable")
    gram_first = np.flatnonzero(np.diff(gram[by_gram], prepend=-1))
    word_by_gram, has_grams = of_word[by_gram], of_word[word_first]
    del by_gram, of_word
    scale = (1 / size).astype(np.float32)
    phrases = _phrase_starts(text)
    counts = np.diff(np.append(np.flatnonzero(np.diff(text[phrases], prepend=-1)), len(phrases)))
    by_word = np.argsort(word, kind="stable")
    use_first = np.flatnonzero(np.diff(word[by_word], prepend=-1))
    phrase_by_word = np.repeat(np.arange(len(phrases)), np.diff(np.append(phrases, len(text))))[by_word]

    def summed(values: np.ndarray, index: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Sums over stretches of ``values[:, index]``, one dimension after another to save memory."""
        return np.stack([np.add.reduceat(v[index], first) for v in values])

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (DIMENSIONS, len(learned))).astype(np.float32)
    softmax = rng.normal(0, 1, DIMENSIONS).astype(np.float32)
    bias = np.float32(-1)
    steps = [_Adam(rate) for _ in range(3)]
    vectors = np.zeros((DIMENSIONS, len(source)), np.float32)
    for _ in range(epochs):
        vectors[:, has_grams] = summed(embeddings, gram, word_first)
        means = summed(vectors * scale, word, phrases) / np.float32(PHRASE_WORDS)
        found, pooled, weight = _pool(softmax @ means + bias, text[phrases])
        error = (1 / (1 + np.exp(-pooled)) - labels[found]) / len(texts)
        error = (np.repeat(error, counts) * weight).astype(np.float32)
        back = summed(softmax[:, None] * (error / PHRASE_WORDS), phrase_by_word, use_first) * scale
        gradients = (summed(back, word_by_gram, gram_first), means @ error, error.sum())
        embeddings, softmax, bias = (s(v, g) for s, v, g in zip(steps, (embeddings, softmax, bias), gradients))
    gram_logits = np.zeros(BUCKETS, np.float32)
    gram_logits[learned] = softmax @ embeddings
    return ToxicityModel(gram_logits, float(bias))


def _vocabulary(texts: list[str], block_chars: int = 300_000) -> tuple[np.ndarray, ...]:
    """Each text's distinct words in reading order: their hashes, their text, their n-grams and how many."""
    parts = []
    for part in blocks(texts, block_chars):
        words = word_grams(texts[part])
        kept, form = _distinct_words(words)
        size = np.diff(words.first)[kept]
        laid = np.append(0, np.cumsum(size))
        grams = words.grams[np.repeat(words.first[kept] - laid[:-1], size) + np.arange(laid[-1])]
        parts.append((form, words.text[kept] + part.start, grams.astype(np.int32), size))
    return tuple(np.concatenate(p) for p in zip(*parts))


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit a model on up to ``per_class`` documents of each class of ``labels.toxic``."""
    return ToxicityModel(**fitted(labelled_sample(documents, labels, "toxic", per_class), fit))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that ``text`` is toxic, over the whole text; null counts as empty."""
    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(values.tolist()))

    return score(F.coalesce(text, F.lit("")))
