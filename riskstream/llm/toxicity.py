"""Toxicity scores from character n-gram embeddings and a linear softmax.

A text is read in passages of a few words, or of a few characters where words are long or a script has
no spaces. A passage is the average of the vectors of its
words' character n-grams; a softmax layer on that average gives its probability of being toxic,
and a document is as toxic as its most toxic passage. Vectors and layer are trained together on
document labels. Words that were never seen share n-grams, and so vectors, with those that were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.llm.samples import hash_sample, sampled_texts

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 17
PASSAGE_WORDS = 16
PASSAGE_CHARS = 128
FULL_PASSAGE = 200


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of every passage, where each passage starts among them, and
    the text that each passage belongs to. Passages without an n-gram are left out.

    Words beyond ``PASSAGE_CHARS`` characters are cut into passages of that length twice, the second time
    half a length further on, so that what one cut divides is whole in the other."""
    words = [t.lower().split() for t in texts]
    spaced = [f" {' '.join(w)} " for w in words]
    chars = np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), np.uint32)
    letter = chars != 32
    lengths = np.array([len(t) for t in spaced])
    first = np.cumsum(lengths) - lengths
    word = np.flatnonzero(~letter[:-1] & letter[1:])
    nth = _places(np.array([len(w) for w in words]))
    begin = np.sort(np.concatenate([first, word[(nth > 0) & (nth % PASSAGE_WORDS == 0)]]))
    sizes = np.diff(begin, append=len(chars))
    long = np.repeat(sizes > PASSAGE_CHARS, sizes)
    cuts = [_cut(begin, sizes, ahead) for ahead in (0, PASSAGE_CHARS // 2)]
    pieces = np.concatenate(cuts)
    # A key is a piece's number and a bucket. Keys of 32 bits, enough for all but many or huge texts, sort faster.
    kind = np.uint32 if len(pieces) * BUCKETS <= 1 << 32 else np.uint64
    numbers = np.split(np.arange(len(pieces), dtype=kind) * kind(BUCKETS), [len(cuts[0])])
    once, again = (np.repeat(n, np.diff(cut, append=len(chars))) for n, cut in zip(numbers, cuts, strict=True))
    keys = []
    mixed = np.zeros(len(chars) + 1, np.uint32)
    inside = np.ones(len(chars) + 1, bool)
    for n in range(1, max(GRAM_SIZES) + 1):
        # Each hash goes on from that of one character less. Only the ends of an n-gram may be spaces, so
        # none reaches from one text into the next.
        mixed = (mixed[:-1] ^ chars[n - 1 :]) * np.uint32(0x01000193)
        inside = inside[:-1] & letter[n - 2 : -1] if n > 2 else inside[:-1]
        if n in GRAM_SIZES:
            bucket = (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)
            keys.append((once[: len(mixed)] + bucket)[np.flatnonzero(inside)])
            keys.append((again[: len(mixed)] + bucket)[np.flatnonzero(inside & long[: len(mixed)])])
    keys = np.sort(np.concatenate(keys))
    keys = keys[_changes(keys)]
    piece = keys // kind(BUCKETS)
    starts = np.flatnonzero(_changes(piece))
    owner = np.searchsorted(first, pieces[piece[starts]], "right") - 1
    return (keys & kind(BUCKETS - 1)).astype(np.int32), starts, owner


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on for the members of each group, given how many each has."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _cut(begin: np.ndarray, sizes: np.ndarray, ahead: int) -> np.ndarray:
    """Where the pieces of all passages begin; the first piece of each is shorter by ``ahead``."""
    pieces = (sizes - 1 + ahead) // PASSAGE_CHARS + 1
    return np.repeat(begin, pieces) + np.maximum(_places(pieces) * PASSAGE_CHARS - ahead, 0)


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


@dataclass
class ToxicityModel:
    """``weights``: what each n-gram bucket adds to a passage's average; ``bias``: the rest."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of being toxic, per text; a text without words has the bias alone."""
        found = np.full(len(texts), -np.inf)
        if texts:
            grams, starts, owner = passages(texts)
            if len(starts):
                np.maximum.at(found, owner, averages(self.weights, grams, starts))
        found[np.isinf(found)] = 0
        return 1 / (1 + np.exp(-np.clip(found + self.bias, -30, 30)))


def counted(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What each passage's sum is divided by: its n-grams, but no fewer than ``FULL_PASSAGE``, so
    that one odd word left over at the end of a text does not decide by itself."""
    return np.maximum(np.diff(np.r_[starts, len(grams)]), FULL_PASSAGE)


def averages(weights: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[grams], starts, dtype=np.float64) / counted(grams, starts)


def train(texts: list[str], toxic: list[int], dimensions: int = 8, rounds: int = 24, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax layer by gradient steps on the cross-entropy of the documents.

    At first every passage of a document carries its label. In each later round only its most
    toxic passage does, since one insult makes a long document toxic. The two classes weigh the
    same. Without both classes the model finds nothing toxic.
    """
    labels = np.asarray(toxic, dtype=np.float32)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -5.0)
    parts = [passages(texts[i : i + 100]) for i in range(0, len(texts), 100)]
    before = np.cumsum([0, *(len(grams) for grams, _, _ in parts)])
    grams = np.concatenate([p[0] for p in parts])
    starts = np.concatenate([p[1] + n for p, n in zip(parts, before, strict=False)])
    owner = np.concatenate([p[2] + 100 * i for i, p in enumerate(parts)])
    ends = np.r_[starts[1:], len(grams)]
    share = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    share_of_passage = (share / np.maximum(np.bincount(owner, minlength=len(texts)), 1))[owner]
    fit = _Descent(dimensions, seed)
    for _ in range(16):
        fit.step(grams, starts, labels[owner], share_of_passage)
    for _ in range(rounds):
        order = np.lexsort((averages(fit.weights(), grams, starts), owner))
        top = order[np.flatnonzero(np.r_[np.diff(owner[order]) != 0, True])]
        chosen = np.concatenate([grams[a:b] for a, b in zip(starts[top], ends[top], strict=True)])
        chosen_starts = np.r_[0, np.cumsum(ends[top] - starts[top])[:-1]]
        for _ in range(8):
            fit.step(chosen, chosen_starts, labels[owner[top]], share[owner[top]])
    return ToxicityModel(fit.weights(), float(fit.values[2]))


class _Descent:
    """Gradient steps with momentum on vectors, layer and bias. One length for all vectors keeps
    n-grams that few documents share from being learnt by heart: those that many toxic documents
    have in common get nearly all of a step."""

    def __init__(self, dimensions: int, seed: int):
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 1e-3, (BUCKETS, dimensions)).astype(np.float32)
        self.values = [vectors, rng.normal(0, 1, dimensions).astype(np.float32), np.float32(0)]
        self.momenta = [np.zeros_like(v) for v in self.values]

    def weights(self) -> np.ndarray:
        vectors, layer, _ = self.values
        return np.einsum("ij,j->i", vectors, layer)

    def step(self, grams: np.ndarray, starts: np.ndarray, labels: np.ndarray, share: np.ndarray) -> None:
        vectors, layer, bias = self.values
        logits = averages(self.weights(), grams, starts) + bias
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) * share
        sizes = np.diff(np.r_[starts, len(grams)])
        each = np.repeat(error / counted(grams, starts), sizes)
        pull = np.bincount(grams, weights=each, minlength=BUCKETS).astype(np.float32)
        slopes = [pull[:, None] * layer, np.einsum("ij,i->j", vectors, pull), np.float32(error.sum())]
        for i, rate in enumerate((2000, 0.05, 0.5)):
            self.momenta[i] = 0.9 * self.momenta[i] - np.float32(rate) * slopes[i]
            self.values[i] = self.values[i] + self.momenta[i]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, docs_per_class: int = 1200, max_chars: int = 20_000
) -> ToxicityModel:
    """Train on a bounded sample: up to ``docs_per_class`` labelled documents of each class, in
    hash order of their ids, leaving out texts longer than ``max_chars``. Rows of ``labels``
    (``doc_id, toxic``) without a label, and null texts, are not used."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    chosen = [hash_sample(known.where(F.col("toxic") == kind), docs_per_class) for kind in (0, 1)]
    rows = sampled_texts(docs, chosen[0].union(chosen[1]), max_chars).select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text))
    return train([r.text for r in rows], [r.toxic for r in rows])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A column with the probability that ``text`` is toxic; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            yield pd.Series(_in_blocks(model, texts))

    return score(text)


def _in_blocks(model: ToxicityModel, texts: list[str], block_chars: int = 1 << 18) -> np.ndarray:
    """Score texts in blocks of some 260,000 characters, to bound the arrays of a task."""
    cuts = np.cumsum([len(t) for t in texts]) // block_chars
    edges = [0, *(np.flatnonzero(np.diff(cuts)) + 1), len(texts)] if texts else [0]
    parts = [model.score(texts[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    return np.concatenate(parts) if parts else np.zeros(0)
