"""Word-pair model: exact counts, held-out likelihood, and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cpuledger.llm import language_model
from cpuledger.llm.language_model import learn_weights, score_texts


def tokens(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\0"]


def chained_texts(count: int) -> list[str]:
    """Texts in which each word mostly tells the next one."""
    dice = random.Random(4)
    texts = []
    for _ in range(count):
        word, text = dice.randrange(50), []
        for _ in range(dice.randrange(1, 60)):
            text.append(f"w{word}")
            word = (word * 7 + 3) % 50 if dice.random() < 0.8 else dice.randrange(50)
        texts.append(" ".join(text))
    return texts


def test_counts_are_those_of_all_training_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_CHARS", 2_000)
    monkeypatch.setattr(language_model, "SHARD_CHARS", 5_000)
    texts = [*chained_texts(200), None, "", "  \t ", "Ünseen ÜNSEEN", "W1 w1 only one"]
    rows = [(i, t, i % 10 != 0, "clash") for i, t in enumerate(texts)] + [(3, texts[3], True, "clash")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, train boolean, score string")
    found = sorted(score_texts(table, F.col("train")).collect())
    known = Counter(t for _, text, train, _ in rows if train for t in tokens(text))
    total, distinct = sum(known.values()), len(known)
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text, train, _ in rows:
        own, r = tokens(text), by_id[i]
        base = sum(math.log10((known[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.training) == (len(own), sum(known[t] > 0 for t in own), total, train)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)


def test_pairs_make_held_out_texts_likelier(spark):
    rows = [(i, t) for i, t in enumerate(chained_texts(400))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    held_out = score_texts(table, F.col("doc_id") % 10 != 0).where("NOT training").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.7 * held_out[1]  # both are below zero


def test_scores_mix_pair_word_and_uniform_estimates(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_CHARS", 2_000)
    weights = np.array([[0, 0.7, 0.3], [0.2, 0.5, 0.3], *[[0.6, 0.3, 0.1]] * 63])
    monkeypatch.setattr(language_model, "learn_weights", lambda *_: weights)
    texts = dict(enumerate([*chained_texts(150), "", "w1 new w2 new"]))
    known, pairs = Counter(), Counter()
    for i, text in texts.items():
        if i % 5:
            known.update(tokens(text))
            pairs.update(zip(tokens(text), tokens(text)[1:]))
    total, distinct = sum(known.values()), len(known)

    def score(own: list[str]) -> float:
        found = 0.0
        for before, word in zip([None, *own], own):
            seen = known[before] if before else 0
            mix = weights[seen.bit_length()]
            pair = pairs[before, word] / seen if seen else 0
            found += math.log10(mix[0] * pair + mix[1] * known[word] / total + mix[2] / (distinct + 1))
        return found

    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for r in score_texts(table, F.col("doc_id") % 5 != 0).collect():
        assert math.isclose(r.score, score(tokens(texts[r.doc_id])), rel_tol=1e-9)


def test_weights_follow_the_held_out_counts():
    cell = lambda bucket, share, word: bucket << 18 | share << 9 | word
    cells = np.array([cell(3, 256, 256), cell(5, 0, 280), cell(0, 0, 0)])
    weights = learn_weights(cells, np.array([1000, 1000, 10]), 5000, 100)
    assert np.allclose(weights.sum(axis=1), 1)
    assert weights[3, 0] > 0.9 and weights[5, 0] < 0.01 and weights[0, 0] == 0
    assert np.array_equal(weights[4], weights[3])


def test_texts_without_training_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in score_texts(table, F.lit(None).cast("boolean")).collect()}
    assert found[1].n_known == 0 and found[1].score == 0 and found[2].n_tokens == 1
    assert score_texts(table.limit(0), F.lit(True)).collect() == []
