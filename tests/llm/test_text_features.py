"""Importance draws, token alignment and line removal against plain Python versions, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from blobtide.llm.align import PIECE_FILE, RANK_FILE, alignment_scores, token_links, vocabulary
from blobtide.llm.importance import importance_ranks, resampled_documents, span_crcs
from blobtide.llm.lines import Suspects, keys_of, suspected_lines, without_repeated_lines

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, rank string, id string, line string, own string"


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    r = random.Random(seed)
    words = ["tide", "Harbour", "net", "señal", "boat", "汉字", "x" * 70, "q" * 300, "rope", "sail"]
    return [" ".join(r.choices(words, k=r.randrange(1, 60))) for _ in range(n)]


def table(spark, texts: list[str | None]):
    """Texts with ids from 0 and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "r", "i", "l", "o") for i, text in enumerate(texts)], SCHEMA)


def test_span_crcs_equal_zlib():
    r = np.random.default_rng(0)
    raw = r.integers(0, 256, 9000, dtype=np.uint8)
    start = r.integers(0, 5000, 400)
    end = start + np.concatenate([np.arange(1, 201), r.integers(1, 4000, 200)])
    assert span_crcs(raw, start, end).tolist() == [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(start, end, strict=True)]
    assert len(span_crcs(raw, start[:0], end[:0])) == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_equals_plain_version(spark, longest):
    texts = [*made_up_texts(120), None, "", "!?", *["boat " * 30] * 3]
    target = ["Net rope, net sail", "boat-boat", None]
    buckets = 500

    def found(text: str | None) -> list[int]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = (" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = (Counter(b for text in side for b in found(text)) for side in (texts, target))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in range(buckets)]
    expected, order = {}, []
    for i, text in enumerate(texts):
        weight = sum(gain[b] for b in found(text))
        h = int(hashlib.sha256(f"5:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(found(text)), weight, score, None]
        if len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) >= 20:
            order.append((-score, i))
    drawn = [i for _, i in sorted(order)[: len(order) * 25 // 100]]
    for place, i in enumerate(drawn):
        expected[i][3] = place + 1

    docs, wanted = table(spark, texts), spark.createDataFrame([(x,) for x in target], "text string")
    settings = {"percent": 25, "longest": longest, "buckets": buckets, "seed": 5}
    got = {r.id: [r.n_features, r.weight, r.score, r["rank"]] for r in importance_ranks(docs, wanted, **settings).collect()}
    assert got == expected
    taken = resampled_documents(docs, wanted, **settings)
    assert taken.columns == docs.columns and {r.doc_id for r in taken.collect()} == set(drawn)


def test_importance_of_nothing(spark):
    docs, target = table(spark, [None, "a b"]), spark.createDataFrame([], "text string")
    assert [(r.n_features, r["rank"]) for r in importance_ranks(docs, target).orderBy("id").collect()] == [(0, None), (2, None)]
    assert resampled_documents(docs, target).count() == 0
    assert importance_ranks(docs.limit(0), target).count() == 0


def test_alignment_equals_plain_version(spark):
    a, b = (vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in (RANK_FILE, PIECE_FILE))
    odd = [None, "", " ", "▁x", "a\0b \x85 <s></s> <|endoftext|> <0x41>", "汉字" * 90, "\n\n \t", "😀 ñandú ﬁ", *["sail"] * 3]
    texts = [*made_up_texts(40), *odd]
    links, plain = Counter(), []
    for text in texts:
        ids_a, ids_b = ((v.encode([text])[0].tolist() if text else []) for v in (a, b))
        if any(b"".join(v.bytes[i] for i in ids) != b" " + (text or "").encode() for v, ids in ((a, ids_a), (b, ids_b))):
            ids_a, ids_b = [], []
        groups, own_a, own_b, rest_b, size_a, size_b = [], [], [], iter(ids_b), 0, 0
        for i in ids_a:
            own_a.append(i)
            size_a += len(a.bytes[i])
            while size_b < size_a:
                own_b.append(next(rest_b))
                size_b += len(b.bytes[own_b[-1]])
            if size_a == size_b:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
        ends = [(x[-1], y[-1]) for x, y in groups]
        links.update(ends)
        name = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        plain.append((len(ids_a), len(ids_b), groups, ends, hashlib.sha256(name.encode()).hexdigest() if name else ""))
    best = defaultdict(int)
    for (_, y), n in links.items():
        best[y] = max(best[y], n)

    docs = table(spark, texts)
    for r in alignment_scores(docs).collect():
        n_a, n_b, groups, ends, name = plain[r.id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, len(groups), len(ends), name)
        assert (r.n_best, r.count_sum) == (sum(links[e] == best[e[1]] for e in ends), sum(links[e] for e in ends))

    found = token_links(docs).toPandas()
    shared = found[found["kind"] == "overlap"].groupby("id")["shared_bytes"].sum()
    assert all(shared.get(i, 0) == (1 + len(text.encode()) if plain[i][0] else 0) for i, text in enumerate(texts) if text)
    in_groups = found[found["kind"] == "group"].groupby("id").size()
    assert all(in_groups.get(i, 0) == sum(len(x) * len(y) for x, y in p[2]) for i, p in enumerate(plain))
    assert alignment_scores(docs.limit(0)).count() == 0


def test_repeated_lines_equal_plain_version(spark):
    r = random.Random(2)
    lines = [f"line number {i} of the harbour log" for i in range(12)]
    lines += ["é" * 19, "é" * 20, "short", "  \t", "ÄÖ Upper and lower Case here", "äö upper and lower case here"]
    messy = lambda line: r.choice(["", " \t", "\v"]) + r.choice([line, line.upper() if line.isascii() else line]) + r.choice(["", "\r"])
    texts = ["\n".join(messy(line) for line in r.choices(lines, k=r.randrange(9))) for _ in range(30)]
    texts += [f"only here {i}, and nowhere else at all" for i in range(40)] + [None, "", "\n", *[texts[0]] * 3]
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    held = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(i)
    last = {line: max(ids) for line, ids in held.items() if len(ids) >= 3}
    assert len(last) > 10
    for row in without_repeated_lines(table(spark, texts)).collect():
        own = (texts[row.doc_id] or "").split("\n")
        kept = [line for line in own if last.get(key(line), row.doc_id) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.text) == (len(own), len(own) - len(kept), "\n".join(kept))
    assert without_repeated_lines(table(spark, texts).limit(0)).count() == 0


def test_rows_without_id_are_documents_of_their_own(spark):
    line = "the same long line in every text"
    rows = [(None, line), (None, f"{line}\nsecond"), (7, line), (7, line), (3, "third")]
    out = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == [(0, ""), (0, "second"), (3, "third"), (7, line), (7, line)]


def test_filter_suspects_every_repeated_line_and_few_others(spark):
    texts = [f"this line stands in one text only: {i}\nand this one in two: {i // 2}, maybe" for i in range(4000)]
    suspects = suspected_lines(table(spark, texts).repartition(16), "text", 20)
    assert isinstance(suspects, Suspects)
    single = {next(k for k in keys_of(text, 20) if k.startswith(b"this")) for text in texts}
    double = set().union(*(keys_of(text, 20) for text in texts)) - single
    assert set(suspects.among([*double])) == double
    assert len(suspects.among([*single])) < 0.05 * len(single)
