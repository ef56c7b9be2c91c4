"""Toxicity of documents, learnt from document labels alone, down to the sentence.

Labels say whether a document is toxic, not which sentence makes it so. In
multiple-instance learning each sentence gets a probability p from a logistic
model, and the document's is a noisy-or: 1 - product of (1 - p), so one bad
sentence is enough. Fitting that to the document labels teaches the sentence
model, which then points at the offending sentences.

No model is sure that a sentence is harmless, and in a long text thousands of
small doubts would add up to a certainty. So only sentences that are suspicious
by themselves enter a document's score.

A sentence's features are its words and their beginnings, as insults are
inflected.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cpuledger.llm.batches import add_columns

_SENTENCE_ENDS = r"[.!?\n]+"
_STEMS = (4, 5, 6)
_AT_ONCE = 500
#: Pull of the weights towards zero, in documents.
DECAY = 0.5
#: Probability from which a document is taken to be toxic, and from which a sentence counts.
TOXIC_FROM = 0.3
SUSPICIOUS_FROM = 0.05
_EDGES = ".,;:!?\"'()[]{}<>*-_#$%&|/\\~"


def word_features(word: str) -> set[int]:
    """Checksums of the word, in lower case without punctuation around it, and of its beginnings."""
    word = word.strip(_EDGES).lower()
    return {crc32(f.encode()) for f in (word, *(word[:n] + "~" for n in _STEMS if len(word) > n))} if word else set()


@dataclass
class Sentences:
    """Sentences of some texts, their words, and which belong to which."""

    text: pa.Array
    document: np.ndarray
    words: pa.DictionaryArray
    sentence: np.ndarray


def sentences_of(texts: pa.Array) -> Sentences:
    split = pc.split_pattern_regex(pc.fill_null(texts, ""), _SENTENCE_ENDS)
    document = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    sentences = split.flatten()
    words = pc.ascii_split_whitespace(sentences)
    return Sentences(
        sentences, document, words.flatten().dictionary_encode(), pc.list_parent_indices(words).to_numpy(zero_copy_only=False)
    )


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings (by ``word_features``), and the log odds of a sentence that has none of them."""

    weights: dict[int, float]
    bias: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Sentences]:
        """Probability of each document and of each sentence, with the sentences.

        A document without a suspicious sentence scores as its worst one.
        """
        found, weights = sentences_of(texts), self.weights
        of_word = np.array(
            [sum(weights.get(f, 0.0) for f in word_features(w)) for w in found.words.dictionary.to_pylist()] + [0.0]
        )
        codes = found.words.indices.to_numpy(zero_copy_only=False)
        logit = self.bias + np.bincount(found.sentence, of_word[codes], len(found.text))
        p = _probability(logit)
        suspicious = p >= SUSPICIOUS_FROM
        clean = np.bincount(found.document[suspicious], np.log1p(-p[suspicious]), len(texts))
        worst = np.zeros(len(texts))
        np.maximum.at(worst, found.document, p)
        return np.maximum(-np.expm1(clean), worst), p, found


def _features(found: Sentences) -> tuple[np.ndarray, np.ndarray]:
    """Every feature of every word, and the sentence it is in."""
    flat, sizes = array("q"), array("q")
    for word in found.words.dictionary.to_pylist():
        own = word_features(word)
        flat.extend(own)
        sizes.append(len(own))
    flat, sizes = np.array(flat, np.int64), np.array(sizes, np.int64)
    codes = found.words.indices.to_numpy(zero_copy_only=False)
    counts, starts = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
    places = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    return flat[places], np.repeat(found.sentence, counts)


def fit(texts: list[str | None], labels: list[int], rounds: int = 400, most_features: int = 20_000) -> ToxicityModel:
    """Fit the sentence model to document labels by gradient steps on the noisy-or's likelihood.

    Only features whose share of toxic and other documents differs clearly take
    part. Without documents of both kinds every document gets the same low score.
    """
    y = np.asarray(labels, dtype=float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, -12.0 if not y.sum() else 0.0)
    features, sentences, documents, seen = [], [], [], []
    for start in range(0, len(texts), _AT_ONCE):  # in parts, as each word has several features
        found = sentences_of(pa.array(texts[start : start + _AT_ONCE], pa.string()))
        feature, sentence = _features(found)
        pairs = np.unique(found.document[sentence] << 32 | feature)
        toxic = y[start:][pairs >> 32]
        names, which = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
        seen.append((names, np.bincount(which, toxic), np.bincount(which, 1 - toxic)))
        features.append(feature.astype(np.uint32))
        sentences.append((sentence + sum(map(len, documents))).astype(np.int32))
        documents.append(found.document + start)
    names, which = np.unique(np.concatenate([n for n, _, _ in seen]), return_inverse=True)
    toxic, other = (np.bincount(which, np.concatenate([s[k] for s in seen])) for k in (1, 2))
    share = (toxic + other) / len(y)
    gap = toxic / y.sum() - other / (len(y) - y.sum())
    strength = np.abs(gap) / np.sqrt(share * (1 - share) * (1 / y.sum() + 1 / (len(y) - y.sum())) + 1e-12)
    strong = np.flatnonzero((strength > 3.5) & (toxic + other >= 3))
    strong = np.sort(names[strong[np.argsort(-strength[strong], kind="stable")[:most_features]]])
    if not len(strong):
        return ToxicityModel({}, -12.0)
    kept = [np.isin(f, strong) for f in features]
    feature = np.searchsorted(strong, np.concatenate([f[k] for f, k in zip(features, kept)]))
    sentence = np.concatenate([s[k] for s, k in zip(sentences, kept)])
    all_documents = np.concatenate(documents)

    # All sentences without a known feature have the same probability: only their number counts.
    telling, sentence = np.unique(sentence, return_inverse=True)
    document = all_documents[telling]
    plain = np.bincount(all_documents, minlength=len(y)) - np.bincount(document, minlength=len(y))
    weights = np.zeros(len(strong) + 1)  # the last one is the bias
    weights[-1] = -6.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        p, rest = _probability(weights[-1] + np.bincount(sentence, weights[feature], len(telling))), _probability(weights[-1])
        clean = np.exp(np.bincount(document, np.log1p(-p), len(y)) + plain * np.log1p(-rest))
        pull = np.where(y == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        by_sentence = pull[document] * p
        slope = by_sentence.sum() + (pull * plain).sum() * rest
        gradient = np.append(np.bincount(feature, by_sentence[sentence], len(strong)), slope)
        gradient[:-1] -= DECAY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(dict(zip(strong.tolist(), weights.tolist())), float(weights[-1]))


def fit_on_sample(sample: DataFrame, text_col: str = "text", longest: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample of documents with a ``label``.

    Texts of over ``longest`` characters are left out, which bounds the memory.
    What they would teach is how small doubts add up, and those don't count.
    """
    rows = sample.where(f"length(`{text_col}`) <= {longest}").select(text_col, "label").toPandas()
    return fit(rows[text_col].tolist(), rows["label"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", sentence_score: float = 0.5) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each whole text and ``toxic_sentences``, those that score ``sentence_score`` or more.

    Null and empty texts get the score of one sentence without any known word.
    Columns of those names are replaced; repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def columns(texts: pa.Array) -> dict[str, pa.Array]:
        scores, p, found = sent.value.score(texts)
        bad = np.flatnonzero(p >= sentence_score)
        offsets = np.searchsorted(found.document[bad], np.arange(len(texts) + 1)).astype(np.int32)
        return {
            "toxicity": pa.array(scores),
            "toxic_sentences": pa.ListArray.from_arrays(pa.array(offsets), found.text.take(pa.array(bad))),
        }

    return add_columns(docs, text_col, "toxicity double, toxic_sentences array<string>", lambda: columns)
