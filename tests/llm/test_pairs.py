"""Near duplicates and benchmark passages against brute force, on small rows with odd cases."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from blobtide.llm.decontaminate import FingerprintIndex, Passages, clean_documents, contaminations
from blobtide.llm.near_dups import near_duplicates, needed_matches, without_near_duplicates
from blobtide.llm.words import find_words, text_slices

SCHEMA = "doc_id long, text string, n_shingles string, kept string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def shingles(text: str | None) -> frozenset:
    words = words_of(text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented words: copies with few and many edits, repeats, short, blank and null texts."""
    r = random.Random(5)
    make = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    out: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one  TWO"), (905, "two one")]
    for group in range(12):
        base = make(120)
        for copy in range(12):
            words = list(base)
            for _ in range(copy % 7):
                words[r.randrange(120)] = f"x{r.randrange(10**6)}"
            out.append((800 - len(out) if group % 2 else len(out), " ".join(words)))
    out += [out[20], (None, out[30][1]), (907, " ".join(make(30_000)))]
    r.shuffle(out)
    return out


def components(rows: list[tuple]) -> list[int | None]:
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    low = {c: min((d for (d, _), x in zip(rows, label) if x == c and d is not None), default=None) for c in label}
    return [low[c] for c in label]


def test_components_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(d, t, "clash", "clash") for d, t in texts], SCHEMA)
    got = [(r.id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()]
    want = [(d, len(shingles(t)), c) for (d, t), c in zip(texts, components(texts))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(d, t) for d, t in texts if d is not None]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stay = without_near_duplicates(docs).collect()
    worded = [r.doc_id for r in stay if words_of(r.text)]
    assert sorted(worded) == sorted({c for c, (_, t) in zip(components(rows), rows) if words_of(t)})
    assert len(stay) - len(worded) == 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == 0
    assert contaminations(none, items).count() == 0


def test_needed_matches_leave_one_in_a_million():
    assert needed_matches(0.75, 32) == 11 or needed_matches(0.75, 32) == 12


def test_index_finds_all_fingerprints_within_radius():
    random_ = np.random.default_rng(3)
    own = random_.integers(0, 2**64, 50, dtype=np.uint64)
    asked = np.concatenate([own[:, None] ^ (np.uint64(1) << random_.integers(0, 64, (50, k)).astype(np.uint64)).sum(axis=1, dtype=np.uint64)[:, None] for k in range(1, 12)]).ravel()
    want = {(i, j) for i, a in enumerate(asked) for j, b in enumerate(own) if bin(int(a) ^ int(b)).count("1") <= 11}
    assert set(zip(*(x.tolist() for x in FingerprintIndex(own).search(asked)))) == want


def test_passages_are_found_and_clean_texts_left(spark):
    r = random.Random(2)
    make = lambda n: " ".join(f"v{r.randrange(500)}" for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([3, 17, 40, 59, 300])] + [(9, None), (8, "")]
    near = items[2][1].split()
    near[4] = "other"
    docs = [(i, f"{make(70)}\n{text.upper()} {make(5)}") for i, text in items[:5]]
    docs += [(20, f"{make(9)} {' '.join(near)}"), (21, make(900)), (22, None), (23, ""), (24, items[1][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    stated = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contaminations(table, stated).collect()}
    assert set(found) == {(i, i) for i in range(5)} | {(20, 2), (24, 1)}
    assert found[3, 3] == 1.0 and 0.75 <= found[20, 2] < 1
    assert {r.doc_id for r in clean_documents(table, stated).collect()} == {21, 22, 23}


def test_long_passages_are_found_wherever_they_were_changed(spark):
    r = random.Random(8)
    items = [(i, " ".join(f"v{r.randrange(5000)}" for _ in range(n))) for i, n in enumerate([20, 40, 120, 400, 400, 400])]
    docs = []
    for i, text in items:
        words = text.split()
        n = (len(words) - 4) // 7 - 4
        for copy, first in enumerate([0, len(words) // 4, len(words) - max(n, 1)]):
            changed = words[:first] + [f"x{r.randrange(5000)}" for _ in range(n)] + words[first + max(n, 0) :]
            docs.append((10 * i + copy, f"a b c {' '.join(changed)} d e f"))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = contaminations(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(f.doc_id, f.item_id) for f in found} == {(d, d // 10) for d, _ in docs}


def test_repeated_items_hide_no_near_copy(spark):
    words = [f"v{i}" for i in range(40)]
    items = spark.createDataFrame([(i, " ".join(words)) for i in range(3)], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join([*words[:20], "other", *words[21:]]))], "doc_id long, text string")
    assert sorted((f.item_id, round(f.similarity, 3)) for f in contaminations(docs, items).collect()) == [(i, 0.756) for i in range(3)]


def test_changed_copies_of_items_are_found():
    """Items of 20 to 400 made-up words; each copy loses one stretch or single words, down to the threshold."""
    r = random.Random(11)
    common = ["the", "of", "a", "which", "is", "in"]
    word = lambda: r.choice(common) if r.random() < 0.1 else f"w{r.randrange(4000)}"
    texts = [" ".join(word() for _ in range(r.randrange(20, 401))) for _ in range(150)]
    texts += texts[:10]
    passages, cases = Passages(texts, 5, 0.75), []
    passages.prepare()
    for item, text in enumerate(texts[:150]):
        words = text.split()
        least, changed = int((len(words) - 4) * 0.142), list(words)
        if item % 2:
            at, size = r.randrange(len(words)), max(1, least - 4)
            changed[at : at + size] = [f"x{i}" for i in range(min(size, len(words) - at))]
        else:
            for at in r.sample(range(len(words)), max(1, least // 5)):
                changed[at] = f"x{at}"
        if len(shingles(" ".join(changed)) & shingles(text)) >= 0.75 * len(shingles(" ".join(changed)) | shingles(text)):
            cases.append((item, " ".join([*(word() for _ in range(300)), *changed, *(word() for _ in range(300))])))
    assert len(cases) > 100
    found = 0
    for item, doc in cases:
        (part,) = text_slices(pa.array([doc]))
        hits = {i for _, i in passages.find(find_words(part, lower=True))}
        assert {texts[i] for i in hits} <= {texts[item]}
        found += item in hits
    assert found >= 0.9 * len(cases)


def test_phrases_that_many_items_share_weigh_little():
    items = [f"which of the following statements about the {w} is true {w}1 {w}2 {w}3 {w}4 {w}5" for w in "abcdefgh"]
    passages = Passages([*items, items[0]], 5, 0.75)
    passages.prepare()
    own, total = passages.weights[0], passages.totals[0]
    assert passages.similarity(set(own), 0) == 1 and passages.similarity(set(own), 8) == 1
    shared = {code for code, weight in own.items() if weight < 1}
    assert len(shared) == 3 and all(own[code] == 1 / 8 for code in shared)
    assert abs(passages.similarity(shared, 0) - 3 / 8 / total) < 1e-9
    assert abs(passages.similarity({*own, 1, 2}, 0) - 1 / (1 + 2 / len(own))) < 1e-9


def test_clashing_columns_pass_near_duplicate_removal(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(i, text if i < 3 else f"{i} other words", f"id{i}", i, i) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, key long, count long")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], *rows[3:]]
