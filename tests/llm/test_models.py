"""The trained models: gradients, held-out accuracy and exact counts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from blobtide.llm import scoring, toxicity
from blobtide.llm.words import find_words, text_slices


def test_toxicity_of_unseen_texts(spark):
    """Made-up marker words that share a beginning stand for insults."""
    r = random.Random(4)
    word = lambda: "".join(r.choice(["la", "mo", "ti", "ren", "su"]) for _ in range(r.randrange(1, 4)))

    def text(bad: bool) -> str:
        words = [word() for _ in range(r.randrange(5, 150))]
        for _ in range(3 * bad):
            words[r.randrange(len(words))] = "grobz" + word()
        return " ".join(words)

    labels = np.array([i % 3 == 0 for i in range(600)], dtype=np.float32)
    network = toxicity.train([text(bool(b)) for b in labels], labels)
    rows = [(i, text(i % 2 == 0)) for i in range(100)] + [(1000, None), (1001, ""), (1003, text(False) * 200 + " grobzti")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(network).alias("s")).collect()}
    assert sum((score[i] >= 0.5) == (i % 2 == 0) for i in range(100)) >= 95
    assert score[1000] == score[1001] == network.rate and score[1003] > 0.5


def test_attention_gradients_and_coverage():
    r = np.random.default_rng(0)
    model = scoring.Attention(r.integers(0, 50, 300))
    for k in model.p:
        model.p[k] = (model.p[k] + 0.2 * r.standard_normal(model.p[k].shape)).astype(np.float32)
    ids = r.integers(0, 300, 200).astype(np.int32)
    _, place, scored = scoring.windows(np.array([0, 90, 200]))
    assert sorted(place[scored].tolist()) == [*range(89), *range(90, 199)]
    target = ids[place[scored] + 1]
    loss = lambda: float(np.mean(model.within[target] - model.log_chances(model.table(), ids, place, scored), dtype=float))
    for k, g in model.gradients(ids[place], ids[place + 1], scored).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old = model.p[k][at]
        model.p[k][at] = old + 0.01
        up = loss()
        model.p[k][at] = old - 0.01
        assert abs((up - loss()) / 0.02 - g[at]) < 0.02 * abs(g[at]) + 1e-5, k
        model.p[k][at] = old


def test_attention_learns_alike_from_scores_beyond_the_exponential_range():
    """Shares and class chances keep their sums, masked places stay zero."""
    for scale in (1, 1000):
        scores = (scale * np.random.default_rng(1).standard_normal((3, 4, 4))).astype(np.float32)
        kept = np.tri(4, dtype=np.float32)
        masked = np.where(kept > 0, scores.astype(float), -np.inf)
        want = np.exp(masked - masked.max(axis=2, keepdims=True))
        scoring.exponentials(scores, kept)
        np.testing.assert_allclose(scores / scores.sum(axis=2, keepdims=True), want / want.sum(axis=2, keepdims=True), atol=1e-4)


def test_every_token_has_context_and_frequent_ones_their_own_class():
    _, place, scored = scoring.windows(np.array([0, 500]))
    context = np.broadcast_to(np.arange(place.shape[1]), place.shape) + 1
    assert (context >= np.minimum(place + 1, 8))[scored].all()
    kind = scoring.Attention(np.arange(1000, 0, -1)).kind
    assert (np.bincount(kind) == 1).sum() >= 96


def test_attention_learns_from_whole_texts(spark):
    """Only far behind the beginning of each text do two words take turns."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], scoring.TOKENIZER_FILE)
    subwords = scoring.subwords_of(path)
    part = next(text_slices(pa.array(["one " * 100 + "red blue " * 200])))
    ids, at, _ = scoring.sequences(subwords, part, find_words(part, lower=True))
    counts = np.bincount(ids, minlength=subwords.size)
    texts = spark.createDataFrame([("one " * 100 + "red blue " * 200,)] * 200, "text string").repartition(2)
    model = scoring.train_model(texts, counts, path)
    _, place, scored = scoring.windows(at)
    chances = model.log_chances(model.table(), ids, place, scored)
    assert np.exp(chances[place[scored] > 150]).mean() > 0.9


def test_unigram_scores_are_exact(spark):
    r = random.Random(6)
    texts = [" ".join(r.choice("ABCDEFGHIJ") * r.randrange(1, 4) for _ in range(r.randrange(90))) for _ in range(40)]
    training, rows = texts[:30], [*enumerate(texts), (90, None), (91, "never seen"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "id long, text string")
    out = scoring.score_texts(docs, spark.createDataFrame([(t,) for t in training], "text string")).collect()
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for t in training for w in tokens(t))
    below = sum(counts.values()) + len(counts) + 1
    want = sorted((i, len(tokens(t)), sum(w in counts for w in tokens(t)), round(sum(math.log10((counts[w] + 1) / below) for w in tokens(t)), 5)) for i, t in rows)
    assert sorted((r.id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in out) == want
    assert all(r.score < 0 and r.train_tokens == sum(counts.values()) for r in out)


def test_one_long_text_does_not_use_up_the_sample():
    assert toxicity.fitting([5, 100, 4, 2, 1], 10) == [True, False, True, False, True]
