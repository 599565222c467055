"""Toxicity: a factorization machine over hashed terms.

Besides a weight per term, each term has a short vector; the product of two
terms' vectors is the weight of their meeting in one text, which a linear
model cannot give.  Terms are words and their beginnings, so inflected forms
of a stem share what is learned.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.decontamination import words
from murmur.llm.texts import batch_texts, measure_texts

STEMS = (4, 5, 6)


def hashed_terms(text: bytes) -> set[int]:
    """32-bit hashes of the text's distinct words and of their first bytes."""
    found = set(words(text))
    hashes = set(map(crc32, found))
    for size in STEMS:
        hashes.update(crc32(stem, size) for stem in {w[:size] for w in found if len(w) > size})
    return hashes


@dataclass
class FactorizationMachine:
    places: dict[int, int]  # hashed term -> row of the weights
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: bytes) -> float:
        get = self.places.get
        rows = [p for t in hashed_terms(text) if (p := get(t)) is not None]
        v = self.vectors[rows]
        pairs = (v.sum(0) ** 2 - (v**2).sum(0)).sum() / 2
        return float(_sigmoid(self.bias + self.weights[rows].sum() + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", most_rows: int = 10_000,
    most_terms: int = 2048, rank: int = 4, epochs: int = 30, seed: int = 7,
) -> FactorizationMachine:
    """Learns from at most ``most_rows`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1), chosen by hash.

    Only terms that clearly go with either label take part.  Rows with a null
    label or without a document are left out; without rows of both labels the
    score is the share of label 1, or one half.
    """
    chosen = labels.filter("label IS NOT NULL").select(doc_id, "label").orderBy(F.xxhash64(doc_id), doc_id, "label").limit(most_rows)
    rows = measure_texts(
        docs.select(doc_id, text).join(F.broadcast(chosen), doc_id), [text], ["label"], "terms array<bigint>",
        lambda: lambda batch: [[sorted(hashed_terms(t)) for t in batch_texts(batch, text)]],
    ).toArrow()
    label = rows["label"].to_numpy().astype(np.float32)
    terms = [t.values.to_numpy() for t in rows["terms"]]
    share = float(np.clip(label.mean(), 1e-3, 1 - 1e-3)) if len(label) else 0.5
    machine = FactorizationMachine({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, rank)))
    if not 0 < label.sum() < len(label):
        return machine

    known, at = np.unique(np.concatenate(terms), return_inverse=True)
    row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    chosen_terms = telling_terms(at, label[row], len(known), label, most_terms)
    machine.places = {int(known[k]): i for i, k in enumerate(chosen_terms)}
    place = np.full(len(known), -1)
    place[chosen_terms] = np.arange(len(chosen_terms))
    present = place[at] >= 0
    x = np.zeros((len(label), len(chosen_terms)), np.uint8)
    x[row[present], place[at[present]]] = 1
    _train(machine, x, label, rank, epochs, seed)
    return machine


def telling_terms(at: np.ndarray, labels: np.ndarray, size: int, label: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` terms with the highest chi-square against the label, if beyond chance (15) and in 3 texts."""
    n, ones = len(label), label.sum()
    seen = np.bincount(at, minlength=size).astype(float)
    both = np.bincount(at, weights=labels, minlength=size)
    apart = seen * (n - seen) * ones * (n - ones)
    chi2 = n * (both * n - seen * ones) ** 2 / np.maximum(apart, 1)
    good = np.flatnonzero((chi2 > 15) & (seen >= 3) & (seen < n))
    return good[np.argsort(-chi2[good], kind="stable")[:most]]


def _train(machine: FactorizationMachine, x: np.ndarray, label: np.ndarray, rank: int, epochs: int, seed: int) -> None:
    """Adam on the logistic loss with a small quadratic penalty."""
    random = np.random.default_rng(seed)
    parameters = [np.array([machine.bias]), np.zeros(x.shape[1]), random.normal(0, 0.01, (x.shape[1], rank))]
    parameters = [p.astype(np.float32) for p in parameters]
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(label)), max(1, len(label) // 500)):
            step += 1
            bias, weights, vectors = parameters
            b = x[rows].astype(np.float32)
            sums = b @ vectors
            pairs = ((sums**2).sum(1) - b @ (vectors**2).sum(1)) / 2
            error = (_sigmoid(bias + b @ weights + pairs) - label[rows]) / len(rows)
            slopes = [
                error.sum(keepdims=True),
                b.T @ error + 1e-5 * weights,
                b.T @ (error[:, None] * sums) - (b.T @ error)[:, None] * vectors + 1e-4 * vectors,
            ]
            for p, g, m, v in zip(parameters, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    machine.bias, machine.weights, machine.vectors = float(parameters[0][0]), parameters[1], parameters[2]


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``score``, the probability of label 1, from each whole text."""
    return measure_texts(
        docs, [text], keep, "score double", lambda: lambda batch: [[machine.score(t) for t in batch_texts(batch, text)]]
    )
