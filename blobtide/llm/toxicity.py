"""Toxicity scores from a bidirectional gated recurrent network.

A word enters the network as the sum of a learned vector for the word and one
for each run of four bytes in it, so unseen words take after those that they
resemble.  One recurrent pass runs forwards and one backwards over a window of
words; attention pools their states into one logit.  Windows overlap and cover
the whole text, whose score is that of its most toxic window.  The network is
trained in numpy on a bounded sample of labelled texts, each represented by
the window that scores highest, chosen anew as training goes on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.llm.words import Slice, Words, find_words, mix, text_slices

WINDOW = 64
STRIDE = 48
WIDTH = 8
STATE = 8
WORD_VECTORS = 4096
GRAM_VECTORS = 16384
GRAM = 4
# Products of this many windows stay on one thread, whose helpers would otherwise spin between the small steps.
BATCH = 1024
# Steps between choices of each text's highest window.
CHOICE_STEPS = 16


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Vocabulary:
    """Words by their hashes: vector numbers of each word, and of its byte runs, which begin at ``at``."""

    code: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    at: np.ndarray

    def some(self, which: np.ndarray) -> Vocabulary:
        length = self.at[which + 1] - self.at[which]
        at = np.concatenate([[0], np.cumsum(length)])
        grams = self.grams[np.arange(at[-1]) + np.repeat(self.at[which] - at[:-1], length)]
        return Vocabulary(self.code[which], self.words[which], grams, at)


def vocabulary(part: Slice, words: Words) -> tuple[Vocabulary, np.ndarray]:
    """Distinct words of a slice, and which of them stands where."""
    codes, first, token = np.unique(words.code, return_index=True, return_inverse=True)
    start, end = words.start[first], words.end[first]
    # A run may take in the byte before the word, which stands for its beginning.
    length = np.maximum(end - start - GRAM + 2, 1)
    at = np.concatenate([[0], np.cumsum(length)])
    place = np.arange(at[-1]) - np.repeat(at[:-1] - start, length) - 1
    begin, stop = np.repeat(start, length), np.repeat(end, length)
    code = np.zeros(len(place), dtype=np.uint64)
    for i in range(GRAM):
        here = place + i
        inside = (here >= begin) & (here < stop)
        byte = part.raw[np.clip(here, 0, max(len(part.raw) - 1, 0))].astype(np.uint64)
        byte = np.where((byte >= 65) & (byte <= 90), byte + np.uint64(32), byte)
        code = code << np.uint64(8) | np.where(inside, byte, np.uint64(32))
    grams = (mix(code) % np.uint64(GRAM_VECTORS)).astype(np.int32)
    return Vocabulary(codes, (codes % np.uint64(WORD_VECTORS)).astype(np.int32), grams, at), token


def training_windows(texts: list[str]) -> tuple[Vocabulary, np.ndarray, np.ndarray, np.ndarray] | None:
    """One vocabulary over all texts, and of each window its row, words and which are filled; None without words.

    Texts are read slice by slice, so little beyond the result is held at once.
    """
    parts, rows, tokens, masks, known = [], [], [], [], 0
    for part in text_slices(pa.array(texts, pa.string())):
        words = find_words(part, lower=True)
        if not len(words.code):
            continue
        v, token = vocabulary(part, words)
        row, place, filled = windows(words)
        parts.append(v)
        rows.append(row + part.first)
        tokens.append((token[place] + known).astype(np.int32))
        masks.append(filled)
        known += len(v.code)
    if not parts:
        return None
    starts = np.cumsum([0, *(len(v.grams) for v in parts)])
    at = np.concatenate([v.at[:-1] + start for v, start in zip(parts, starts[:-1], strict=True)] + [starts[-1:]])
    everything = Vocabulary(*(np.concatenate([getattr(v, k) for v in parts]) for k in ("code", "words", "grams")), at)
    _, first, same = np.unique(everything.code, return_index=True, return_inverse=True)
    return everything.some(first), np.concatenate(rows), same.astype(np.int32)[np.concatenate(tokens)], np.concatenate(masks)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each window, and its words' positions with a mask of those that are filled."""
    count = np.diff(words.at)
    pieces = np.where(count > 0, np.maximum(-(-(count - WINDOW) // STRIDE), 0) + 1, 0)
    row = np.repeat(np.arange(len(count)), pieces)
    step = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    place = (words.at[row] + step * STRIDE)[:, None] + np.arange(WINDOW)
    filled = place < words.at[row + 1][:, None]
    return row, np.where(filled, place, 0), filled


class Network:
    """The trained parameters and the passes over batches of windows."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)

        def near_zero(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)

        self.p = {
            "word": near_zero(WORD_VECTORS, WIDTH) * 6,
            "gram": near_zero(GRAM_VECTORS, WIDTH) * 6,
            "into": near_zero(2, WIDTH, 3 * STATE),
            "state": near_zero(2, STATE, 3 * STATE),
            "bias": np.zeros((2, 1, 3 * STATE), np.float32),
            "attend": near_zero(2 * STATE, 1)[:, 0],
            "out": near_zero(2 * STATE, 1)[:, 0],
            "level": np.zeros(1, np.float32),
        }
        self.rate = 0.0

    def vectors(self, v: Vocabulary) -> np.ndarray:
        if not len(v.words):
            return np.zeros((0, WIDTH), np.float32)
        return self.p["word"][v.words] + np.add.reduceat(self.p["gram"][v.grams], v.at[:-1], axis=0)

    def forward(self, entered: np.ndarray, index: np.ndarray, filled: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows.  ``entered``: by direction and word, what enters the gates; ``keep`` gets what training needs."""
        n, length = index.shape
        states = np.zeros((length, n, 2 * STATE), np.float32)
        for way in (0, 1):
            h = np.zeros((n, STATE), np.float32)
            for t in range(length) if way == 0 else reversed(range(length)):
                x, on = entered[way][index[:, t]], filled[:, t, None]
                u = h @ self.p["state"][way]
                gates = sigmoid(x[:, : 2 * STATE] + u[:, : 2 * STATE])
                z, r = gates[:, :STATE], gates[:, STATE:]
                new = 2 * sigmoid(2 * (x[:, 2 * STATE :] + r * u[:, 2 * STATE :])) - 1
                if keep is not None:
                    keep.append((way, t, h, z, r, new, u[:, 2 * STATE :], on))
                h = np.where(on, new + z * (h - new), h)
                states[t, :, way * STATE : (way + 1) * STATE] = h
        score = np.where(filled.T, np.einsum("tns,s->tn", states, self.p["attend"]), -1e9)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", share, states)
        if keep is not None:
            keep.append((states, share, pooled))
        return pooled @ self.p["out"] + self.p["level"]

    def entered(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("vw,kwg->kvg", vectors, self.p["into"]) + self.p["bias"]

    def gradients(self, vectors: np.ndarray, index: np.ndarray, filled: np.ndarray, label: np.ndarray):
        """Gradients of the mean log loss by parameter, and by word vector."""
        keep: list = []
        logit = self.forward(self.entered(vectors), index, filled, keep)
        states, share, pooled = keep.pop()
        g = {k: np.zeros_like(v) for k, v in self.p.items() if k not in ("word", "gram")}
        d = (sigmoid(logit) - label).astype(np.float32) / len(label)
        g["out"], g["level"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * self.p["out"]
        along = np.einsum("tns,ns->tn", states, d_pooled)
        d_score = share * (along - (share * along).sum(axis=0))
        g["attend"] = np.einsum("tn,tns->s", d_score, states)
        d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        d_gates = np.zeros((2, *filled.T.shape, 3 * STATE), np.float32)
        d_h = np.zeros((len(label), STATE), np.float32)
        last = None
        for way, t, h, z, r, new, u, on in reversed(keep):
            if way != last:
                d_h, last = np.zeros_like(d_h), way
            d_h = d_h + d_states[t, :, way * STATE : (way + 1) * STATE]
            d_on = np.where(on, d_h, 0)
            d_new = d_on * (1 - z) * (1 - new * new)
            d_z = d_on * (h - new) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
            d_gates[way, t] = np.concatenate([d_z, d_r, d_new], axis=1)
            g["state"][way] += h.T @ d_u
            d_h = np.where(on, d_on * z, d_h) + d_u @ self.p["state"][way].T
        flat = np.ascontiguousarray(d_gates.reshape(2, -1, 3 * STATE).transpose(0, 2, 1))
        place = index.T.ravel()
        d_entered = np.array([[np.bincount(place, g_, len(vectors)) for g_ in way] for way in flat], np.float32).transpose(0, 2, 1)
        g["bias"] = d_entered.sum(axis=1, keepdims=True)
        g["into"] = np.einsum("vw,kvg->kwg", vectors, d_entered)
        return g, np.einsum("kvg,kwg->vw", d_entered, self.p["into"])


def train(texts: list[str], labels: np.ndarray, steps: int = 480, batch: int = 128, seed: int = 0) -> Network:
    """Fit a network to labelled texts; texts without words are left out."""
    network, random = Network(seed), np.random.default_rng(seed)
    network.rate = float(np.mean(labels)) if len(labels) else 0.0
    found = training_windows(texts)
    if found is None:
        return network
    v, row, index, filled = found
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    p = network.p
    moments = {k: (np.zeros_like(a), np.zeros_like(a)) for k, a in p.items()}
    step, chosen_at, epochs = 0, -CHOICE_STEPS, max(6, steps // max(1, len(first) // batch))
    for epoch in range(epochs):
        if epoch < epochs // 6:
            size = np.diff(np.append(first, len(row)))
            chosen = first + (random.random(len(first)) * size).astype(np.int64)
        elif step - chosen_at >= CHOICE_STEPS:
            chosen_at = step
            entered = network.entered(network.vectors(v))
            score = np.concatenate([network.forward(entered, index[i : i + BATCH], filled[i : i + BATCH]) for i in range(0, len(row), BATCH)])
            order = np.lexsort((score, row))
            chosen = order[np.append(first[1:], len(row)) - 1]
        for some in np.array_split(random.permutation(chosen), max(1, len(chosen) // batch)):
            used, local = np.unique(index[some], return_inverse=True)
            here = v.some(used)
            g, d = network.gradients(network.vectors(here), local.reshape(len(some), WINDOW), filled[some], labels[row[some]])
            for name, where, what in (("word", here.words, d), ("gram", here.grams, np.repeat(d, np.diff(here.at), axis=0))):
                g[name] = np.stack([np.bincount(where, what[:, i], len(p[name])) for i in range(WIDTH)], axis=1)
            step += 1
            for k, a in p.items():
                mean, square = moments[k]
                mean += 0.1 * (g[k] - mean)
                square += 0.01 * (g[k] ** 2 - square)
                a -= 0.01 * (mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6) + 0.001 * a)
    return network


def toxicity(network: Network, text: str | Column = "text") -> Column:
    """Probability that a text is toxic; null and blank texts get the share of toxic texts in training."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), network.rate)
        for part in text_slices(texts):
            words = find_words(part, lower=True)
            if not len(words.code):
                continue
            v, token = vocabulary(part, words)
            entered = network.entered(network.vectors(v))
            row, place, filled = windows(words)
            score = sigmoid(network.forward(entered, token[place], filled))
            best = np.full(part.rows, -1.0)
            np.maximum.at(best, row, score)
            some = np.flatnonzero(best >= 0)
            out[part.first + some] = best[some]
        return pa.array(out)

    return run(text)


def fitting(sizes: list[int], most: int) -> list[bool]:
    """Which of some texts to take, in order, so that they have ``most`` bytes in all; one that does not fit is passed over."""
    taken, out = 0, []
    for size in sizes:
        out.append(taken + size <= most)
        taken += size * out[-1]
    return out


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = 3000, text_bytes: int = 40_000_000) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``per_class`` documents of each class and ``text_bytes`` in all.

    Documents are chosen by a hash of their id; a text too long for what is
    left of the bytes is passed over, and shorter ones after it still count.  Null labels, and ids whose
    labels disagree, are left out.
    """
    known = labels.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    known = known.where("toxic = most and doc_id is not null").select("doc_id", "toxic")
    sizes = docs.where("text is not null").groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("bytes"))
    sized = known.join(sizes, "doc_id")
    one, zero = (
        sized.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).toPandas()
        for kind in (1, 0)
    )
    chosen = [side[np.array(fitting(side["bytes"].tolist(), text_bytes // 2), dtype=bool)] for side in (one, zero)]
    ids = [(int(i), int(t)) for side in chosen for i, t in zip(side["doc_id"], side["toxic"], strict=True)]
    picked = docs.sparkSession.createDataFrame(ids, "doc_id long, toxic int")
    rows = docs.join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text").dropDuplicates(["doc_id"]).toPandas()
    rows = rows.sort_values("doc_id")
    return rows["text"].tolist(), rows["toxic"].to_numpy(dtype=np.float32)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each row of ``documents``, learned from two thirds of ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    network = train(*training_sample(docs.where(~held_out), labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(network).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
