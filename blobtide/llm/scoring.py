"""Language-model scores of whole texts.

The model is a small causal self-attention network over subword ids, written
in numpy.  It predicts the class of the next subword from the ones before it
in a window; frequent subwords are classes of their own, and the rest share
classes in which they are told apart by their corpus counts.  Training takes every
window of every training text.  It runs on all partitions at once, each from the
same parameters, and the results are averaged.  For scoring, windows overlap, and every token
is predicted once, with at least ``WINDOW - STRIDE`` tokens of context where
the text has them.

A word's probability is the mean of what the network gives its subwords and of
its share in the training texts, so the lexicon grows with the corpus.  The same
exact counts give the unigram score that is returned beside it.
Words above a fixed share of all tokens, of which there cannot be more than one
over that share, travel to the tasks; the others are joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobtide.llm.words import Slice, Words, find_words, text_slices
from blobtide.session import ensure_checkpoint_dir

WINDOW = 32
STRIDE = 24
WIDTH = 16
CLASSES = 128
HASHED = 2048
HEAD_SHARE = 5e-7
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
KEPT_WORDS = 500_000
END_CODE = 0


class Subwords:
    """Subword ids of lower-case words, each after a space; the id after the last is the end mark.

    Words met before are looked up by their code.  Beyond ``KEPT_WORDS`` of them the memory starts anew.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.size = self.end + 1
        self.begins = np.zeros(self.size, dtype=bool)
        self.begins[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.forget()

    def forget(self) -> None:
        self.code = np.zeros(0, np.uint64)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def learn(self, code: np.ndarray, first: np.ndarray, part: Slice, words: Words) -> None:
        """Remember those of some distinct sorted codes that are new; ``first`` is a word with each code."""
        if len(self.code) > KEPT_WORDS:
            self.forget()
        at = np.searchsorted(self.code, code)
        new = np.ones(len(code), dtype=bool)
        if len(self.code):
            new = self.code[np.minimum(at, len(self.code) - 1)] != code
        ids, length = self.split(first[new], part, words)
        self.start = np.insert(self.start, at[new], len(self.flat) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at[new], length)
        self.code = np.insert(self.code, at[new], code[new])
        self.flat = np.concatenate([self.flat, ids.astype(np.int32)])

    def of(self, code: np.ndarray, first: np.ndarray, part: Slice, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each of some distinct sorted codes begin in ``flat``, and how many they are."""
        self.learn(code, first, part, words)
        at = np.searchsorted(self.code, code)
        return self.start[at], self.length[at]

    def split(self, first: np.ndarray, part: Slice, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words one after the other, and how many each has."""
        if not len(first):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        raw = part.raw.tobytes()
        spans = zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)
        texts = [(b" " + raw[a:b]).decode("utf-8", "replace").lower() for a, b in spans]
        ids = np.array(self.encoding.encode_ordinary("".join(texts)), dtype=np.int64)
        # A space stands before each word and nowhere else.
        at = np.flatnonzero(self.begins[ids])
        if len(at) == len(first):
            return ids, np.diff(np.append(at, len(ids)))
        lists = [self.encoding.encode_ordinary(text) for text in texts]
        return np.array(list(chain.from_iterable(lists)), dtype=np.int64), np.array(list(map(len, lists)))

    def ids(self, part: Slice, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words of a slice in turn, and how many each word has."""
        code, first, token = np.unique(words.code, return_index=True, return_inverse=True)
        start, length = self.of(code, first, part, words)
        count = length[token]
        return self.joined(start[token], count), count

    def joined(self, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The ids of runs in ``flat``, one run after the other."""
        return self.flat[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]


@cache
def subwords_of(path: str) -> Subwords:
    """One tokenizer for all tasks of a Python process."""
    return Subwords(path)


def sequences(subwords: Subwords, part: Slice, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its ids between two end marks, one text after the other, where each begins, and ids by word."""
    ids, count = subwords.ids(part, words)
    sums = np.concatenate([[0], np.cumsum(count)])[words.at]
    at = sums + 2 * np.arange(part.rows + 1)
    out = np.full(at[-1], subwords.end, dtype=np.int32)
    out[np.arange(len(ids)) + 2 * np.repeat(np.arange(part.rows), np.diff(sums)) + 1] = ids
    return out, at, count


def windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, input positions and a mask of the positions whose next token is to be predicted, for each window."""
    steps = np.diff(at) - 1
    pieces = np.maximum(-(-(steps - WINDOW) // STRIDE), 0) + 1
    row = np.repeat(np.arange(len(steps)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    place = (at[row] + piece * STRIDE)[:, None] + np.arange(WINDOW)
    inside = place < (at[row + 1] - 1)[:, None]
    fresh = (piece == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - STRIDE)
    return row, np.where(inside, place, 0), inside & fresh


class Attention:
    """One head of causal self-attention that predicts the class of the next subword."""

    SHAPES = {
        "own": (CLASSES, WIDTH),
        "hashed": (HASHED, WIDTH),
        "query": (WIDTH, WIDTH),
        "key": (WIDTH, WIDTH),
        "value": (WIDTH, WIDTH),
        "back": (WINDOW,),
        "out": (WIDTH, CLASSES),
        "level": (CLASSES,),
    }

    def __init__(self, counts: np.ndarray, seed: int = 0):
        """``counts``: of each subword in the training texts."""
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), dtype=np.int64)
        rank[order] = np.arange(len(counts))
        single = CLASSES * 3 // 4
        self.kind = np.where(rank < single, rank, single + rank % (CLASSES - single))
        smooth = counts + 0.5
        total = np.bincount(self.kind, smooth, CLASSES)
        self.within = np.log(smooth / total[self.kind]).astype(np.float32)
        random = np.random.default_rng(seed)
        self.p = {k: (0.3 * random.standard_normal(shape)).astype(np.float32) for k, shape in self.SHAPES.items()}
        self.p["out"] *= 0
        self.p["back"] *= 0
        self.p["level"] = np.log(total / total.sum()).astype(np.float32)
        self.hash = np.arange(len(counts)) * 40503 % HASHED
        self.later = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
        self.earlier = np.tri(WINDOW, dtype=np.float32)
        self.gap = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.p[k].ravel() for k in self.SHAPES])

    def load(self, values: np.ndarray) -> None:
        at = 0
        for k, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            self.p[k] = values[at : at + size].reshape(shape).astype(np.float32, copy=False)
            at += size

    def table(self) -> np.ndarray:
        """For every subword its query, key, value, a one, own vector and a zero, side by side.

        Queries are shortened where their products with keys could leave the
        range of the exponential function.
        """
        x = self.p["own"][self.kind] + self.p["hashed"][self.hash]
        q, k = x @ self.p["query"] / np.float32(np.sqrt(WIDTH)), x @ self.p["key"]
        most = np.linalg.norm(q, axis=1, keepdims=True) * np.linalg.norm(k, axis=1).max()
        one = np.ones((len(x), 1), np.float32)
        return np.concatenate([q * np.minimum(1, 50 / np.maximum(most, 1e-6)), k, x @ self.p["value"], one, x, 0 * one], axis=1)

    def last_layer(self, table: np.ndarray) -> np.ndarray:
        """Output weights over the levels, shortened where a logit could leave the range of the exponential function."""
        value, own = table[:, 2 * WIDTH : 3 * WIDTH], table[:, 3 * WIDTH + 1 : 4 * WIDTH + 1]
        most = np.linalg.norm(value, axis=1).max() + np.linalg.norm(own, axis=1).max()
        most = most * np.linalg.norm(self.p["out"], axis=0).max()
        return np.concatenate([self.p["out"] * min(1, 40 / max(most, 1e-6)), np.clip(self.p["level"], -40, 40)[None]])

    def log_chances(self, table: np.ndarray, ids: np.ndarray, place: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Natural log probability of the token after each scored position.

        The one beside the values sums up the shares, and after division by
        itself it carries the levels.
        """
        out, ones = [np.zeros(0, np.float32)], np.ones(CLASSES, np.float32)
        last = self.last_layer(table)
        bias = np.minimum(self.p["back"], 30)[self.gap] + self.later
        cuts = np.cumsum([WIDTH, WIDTH, WIDTH + 1])
        for i in range(0, len(place), 64):
            where = place[i : i + 64]
            some = np.flatnonzero(scored[i : i + 64])
            q, k, v, x = np.split(table.take(ids.take(where), axis=0), cuts, axis=2)
            share = q @ k.transpose(0, 2, 1)
            share += bias
            np.exp(share, out=share)
            met = share @ v
            met /= met[:, :, WIDTH:].copy()
            met += x
            logit = met.reshape(-1, WIDTH + 1).take(some, axis=0) @ last
            target = ids.take(where.ravel().take(some) + 1)
            right = logit.ravel().take(np.arange(len(target)) * CLASSES + self.kind.take(target)) + self.within.take(target)
            out.append(right - np.log(np.exp(logit, out=logit) @ ones))
        return np.concatenate(out)

    def gradients(self, own: np.ndarray, target: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss of one batch of windows of ids.

        Only scored positions have a loss, so classes are predicted for them
        alone.  Sums along rows are products with ones, which BLAS does faster.
        """
        p, root = self.p, np.float32(np.sqrt(WIDTH))
        kind, hashed = self.kind.take(own.ravel()), self.hash.take(own.ravel())
        x = p["own"].take(kind, axis=0) + p["hashed"].take(hashed, axis=0)
        layers = np.concatenate([p["query"] / root, p["key"], p["value"]], axis=1)
        q, k, v = np.split((x @ layers).reshape(*own.shape, 3 * WIDTH), 3, axis=2)
        share = q @ k.transpose(0, 2, 1)
        share += p["back"][self.gap]
        exponentials(share, self.earlier)
        share /= (share.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(*own.shape, 1)
        met = (share @ v).reshape(-1, WIDTH)

        some = np.flatnonzero(scored)
        state = (x + met).take(some, axis=0)
        d = state @ p["out"]
        d += p["level"]
        exponentials(d)
        d /= (d @ np.full(CLASSES, max(1, len(some)), np.float32))[:, None]
        d.ravel()[np.arange(len(some)) * CLASSES + self.kind.take(target.ravel().take(some))] -= np.float32(1 / max(1, len(some)))
        g = {"out": state.T @ d, "level": np.ones(len(some), np.float32) @ d}

        d_x = np.zeros_like(x)
        d_x[some] = d @ p["out"].T
        d_met = d_x.reshape(*own.shape, WIDTH)
        d_score = d_met @ v.transpose(0, 2, 1)
        d_score -= np.einsum("ij,ij->i", d_x, met).reshape(*own.shape, 1)
        d_score *= share
        g["back"] = np.bincount(self.gap.ravel(), np.ones(len(own), np.float32) @ d_score.reshape(len(own), -1), WINDOW)
        parts = [d_score @ k, d_score.transpose(0, 2, 1) @ q, share.transpose(0, 2, 1) @ d_met]
        d_layers = np.concatenate(parts, axis=2).reshape(-1, 3 * WIDTH)
        g["query"], g["key"], g["value"] = np.split(x.T @ d_layers, 3, axis=1)
        g["query"] = g["query"] / root
        d_x += d_layers @ layers.T
        for name, where, n in (("own", kind, CLASSES), ("hashed", hashed, HASHED)):
            cell = where[:, None] * WIDTH + np.arange(WIDTH)
            g[name] = np.bincount(cell.ravel(), d_x.ravel(), n * WIDTH).reshape(n, WIDTH)
        return g


def exponentials(a: np.ndarray, kept: np.ndarray | None = None) -> None:
    """Exponential function in place, up to a factor for each row of the last axis; zero where not ``kept``.

    Rows are shifted by their maximum only if some value could leave the range of the function.
    """
    if a.size and max(a.max(), -a.min()) > 60:
        if kept is not None:
            np.copyto(a, -np.inf, where=kept == 0)
        a -= a.max(axis=-1, keepdims=True)
    np.exp(a, out=a)
    if kept is not None:
        a *= kept


class Adam:
    """Steps of a learning rate that follows each parameter's own gradients."""

    def __init__(self, model: Attention, rate: float):
        self.model, self.rate, self.n = model, rate, 0
        self.values = model.flat()
        model.load(self.values)
        self.mean, self.square = np.zeros_like(self.values), np.zeros_like(self.values)

    def step(self, g: dict[str, np.ndarray]) -> None:
        """Change all parameters, which the model sees as parts of one array."""
        self.n += 1
        slope = np.concatenate([g[k].ravel() for k in self.model.SHAPES], dtype=np.float32, casting="same_kind")
        self.mean += np.float32(0.1) * (slope - self.mean)
        slope *= slope
        self.square += np.float32(0.01) * (slope - self.square)
        size = np.sqrt(self.square * np.float32(1 / (1 - 0.99**self.n)))
        size += np.float32(1e-6)
        self.values -= np.float32(self.rate / (1 - 0.9**self.n)) * self.mean / size


def _counted(path: str):
    """Partial counts of words (subword false) and of subwords, merged within a task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = subwords_of(path)
        pieces = np.zeros(subwords.size, dtype=np.int64)
        codes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, at = np.unique(np.concatenate(codes), return_inverse=True)
            return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)

        def rows(key: np.ndarray, n: np.ndarray, subword: bool) -> pa.RecordBatch:
            kind = pa.array(np.full(len(key), subword))
            return pa.RecordBatch.from_arrays([kind, pa.array(key.astype(np.int64)), pa.array(n)], ["subword", "code", "n"])

        held = 0
        for batch in batches:
            for part in text_slices(batch["text"]):
                words = find_words(part, lower=True)
                found, first, n = np.unique(words.code, return_index=True, return_counts=True)
                start, length = subwords.of(found, first, part, words)
                ids = subwords.joined(start, length)
                pieces += np.bincount(ids, np.repeat(n, length), subwords.size).astype(np.int64)
                pieces[subwords.end] += part.rows
                codes.append(np.append(found, np.uint64(END_CODE)))
                counts.append(np.append(n, part.rows))
                held += len(found)
                if held > 2_000_000:
                    found, n = merged()
                    if len(found) > 1_000_000:
                        yield rows(found, n, False)
                        found, n = found[:0], n[:0]
                    codes, counts, held = [found], [n], len(found)
        yield rows(*merged(), False)
        seen = np.flatnonzero(pieces)
        yield rows(seen, pieces[seen], True)

    return run


def _trained(path: str, model: Attention, batch: int):
    """Train on a partition; yields every parameter's value, weighted by the windows seen."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = subwords_of(path)
        adam = Adam(model, 0.01)
        seen = 0
        for texts in batches:
            for part in text_slices(texts["text"]):
                ids, at, _ = sequences(subwords, part, find_words(part, lower=True))
                _, place, scored = windows(at)
                for i in range(0, len(place), batch):
                    some = place[i : i + batch]
                    adam.step(model.gradients(ids[some], ids[some + 1], scored[i : i + batch]))
                seen += len(place)
        if seen:
            values = model.flat().astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values * seen), pa.array(np.full(len(values), seen))],
                ["at", "value", "weight"],
            )

    return run


def train_model(texts: DataFrame, counts: np.ndarray, path: str, rounds: int = 2, batch: int = 64) -> Attention:
    """Train on all texts: ``rounds`` times, average what the partitions have learned from the common start."""
    model = Attention(counts)
    for _ in range(rounds):
        learned = texts.mapInArrow(_trained(path, model, batch), "at int, value double, weight long")
        mean = learned.groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas()
        if len(mean):
            model.load(mean.sort_values("at")["value"].to_numpy())
    return model


def word_chances(chances: np.ndarray, place: np.ndarray, scored: np.ndarray, count: np.ndarray, words: Words, at: np.ndarray):
    """Log probability of each word and of each text's end, from those of the tokens."""
    token = np.zeros(at[-1])
    token[place[scored] + 1] = chances
    first = np.cumsum(count) - count + 2 * words.row + 1
    sums = np.concatenate([[0.0], np.cumsum(token)])
    return sums[first + count] - sums[first], token[at[1:] - 1]


def _scored(path: str, model: Attention, head: np.ndarray, share: np.ndarray, smooth: np.ndarray, end: float):
    """``head``: codes of frequent words, with the natural logs of their share and of their smoothed share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = subwords_of(path)
        table = model.table()
        half = np.log(0.5)
        for batch in batches:
            for part in text_slices(batch["text"]):
                words = find_words(part, lower=True)
                ids, at, count = sequences(subwords, part, words)
                _, place, scored = windows(at)
                chances = model.log_chances(table, ids, place, scored)
                own, ended = word_chances(chances, place, scored, count, words, at)
                found = np.minimum(np.searchsorted(head, words.code), len(head) - 1)
                often = head[found] == words.code
                row, known = words.row[often], found[often]
                score = np.bincount(row, np.logaddexp(own[often], share[known]) + half, part.rows)
                score += np.logaddexp(ended, end) + half
                rare = ~often
                offsets = np.concatenate([[0], np.cumsum(np.bincount(words.row[rare], minlength=part.rows))])
                entries = pa.StructArray.from_arrays(
                    [pa.array(words.code[rare].astype(np.int64)), pa.array(own[rare].astype(np.float32))], ["code", "chance"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(part.first, part.rows),
                        pa.array(np.diff(words.at) + 1),
                        pa.array(np.bincount(row, minlength=part.rows)),
                        pa.array(np.bincount(row, smooth[known], part.rows)),
                        pa.array(score),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries),
                    ],
                    ["id", "n_tokens", "n_frequent", "frequent_base", "frequent_score", "rare"],
                )

    return run


def score_texts(docs: DataFrame, training: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs`` (id, text).

    ``training`` (text) is what the model and the counts learn from.  Scores
    are log10 probabilities of the whole text and its end; a null or blank
    text is its end alone.  Without training texts all tokens are unknown.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = (
        training.select("text")
        .mapInArrow(_counted(path), "subword boolean, code long, n long")
        .groupBy("subword", "code")
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
        .checkpoint()
    )
    words = counts.where("not subword").select("code", "n")
    total, distinct, ends = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.expr(f"if(code = {END_CODE}, n, 0)")), F.lit(0))
    ).first()
    pieces = counts.where("subword").toPandas()
    by_id = np.zeros(subwords_of(path).size, dtype=np.int64)
    by_id[pieces["code"].to_numpy(dtype=np.int64)] = pieces["n"]
    model = train_model(training.select("text"), by_id, path)

    least = max(1.0, total * HEAD_SHARE)
    # At most 1 / HEAD_SHARE words can have that share of all tokens.  The end mark's code keeps the table filled.
    head = words.where((F.col("n") >= least) & (F.col("code") != END_CODE)).toPandas()
    codes = np.append(head["code"].to_numpy(dtype=np.int64).astype(np.uint64), np.uint64(END_CODE))
    often = np.append(head["n"].to_numpy(dtype=float), float(ends))
    order = np.argsort(codes)
    below = float(total + distinct + 1)
    with np.errstate(divide="ignore"):
        share, end = np.log(often[order] / max(total, 1)), float(np.log(ends / max(total, 1)))
    smooth = np.log((often[order] + 1) / below)

    kind = docs.schema["id"].dataType.simpleString()
    scored = (
        docs.select("id", "text")
        .mapInArrow(
            _scored(path, model, codes[order], share, smooth, end),
            f"id {kind}, n_tokens long, n_frequent long, frequent_base double, frequent_score double, "
            "rare array<struct<code: long, chance: float>>",
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    lexicon = F.log(F.col("n") / float(max(total, 1)))
    both = F.greatest("chance", lexicon) + F.log1p(F.exp(-F.abs(F.col("chance") - lexicon)))
    rare = (
        scored.select("row", F.inline("rare"))
        .join(words.where(F.col("n") < least), "code", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log((F.coalesce("n", F.lit(0)) + 1) / below)).alias("rare_base"),
            F.sum(F.coalesce(both, "chance") + F.log(F.lit(0.5))).alias("rare_score"),
            F.count("n").alias("n_rare"),
        )
    )

    def in_tens(often_: str, rare_: str, more: float = 0.0) -> Column:
        return (F.col(often_) + F.coalesce(rare_, F.lit(0.0)) + more) / float(np.log(10))

    return scored.join(rare, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        in_tens("frequent_base", "rare_base", float(np.log((ends + 1) / below))).alias("base_score"),
        in_tens("frequent_score", "rare_score").alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of each row of ``documents``, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(docs.select(F.col("doc_id").alias("id"), "text"), docs.where(~held_out))
    return scored.select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )
