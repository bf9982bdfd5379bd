"""Quality, sharding, mixing and web archives on small tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from blobtide.llm.mixing import capped_shares, mix_report, mixed_documents, plan_mix, split_quotas
from blobtide.llm.quality import fit_votes, good_documents, with_quality
from blobtide.llm.shards import Permutation, into_shards, numbered_in_files, shard_documents
from blobtide.llm.warc import read_archives, write_archives


def test_permutation_is_one_to_one_and_inverts():
    for n in (1, 2, 3, 5, 17, 1000, 4097):
        p, x = Permutation(n, 3), np.arange(n)
        assert sorted(p.forward(x)) == x.tolist()
        assert (p.inverse(p.forward(x)) == x).all()


def test_shards_are_even_and_rerun_alike(spark):
    rows = [(i % 90 if i % 7 else None, str(i % 5)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, slot string")
    first, again = (
        into_shards(t, 7, ["doc_id"], seed=4).groupBy("shard", "slot", "doc_id").count().toPandas().fillna(-1)
        for t in (table, table.repartition(5))
    )
    assert sorted(map(tuple, first.values.tolist()), key=repr) == sorted(map(tuple, again.values.tolist()), key=repr)
    sizes = first.groupby("shard")["slot"].agg(["count", "max"])
    assert set(sizes["count"]) <= {28, 29} and (sizes["max"] + 1 == sizes["count"]).all()
    assert into_shards(table.limit(0), 3, ["doc_id"]).count() == 0


def test_documents_in_files_are_sharded_where_they_stand(spark, tmp_path):
    path = f"{tmp_path}/docs"
    made = spark.range(0, 500, 1, 7).selectExpr("if(id % 9 = 0, null, id div 2) as doc_id", "'x' as text", "id as shard")
    made.write.parquet(path)
    files = spark.read.parquet(path)
    assert numbered_in_files(files.where("text = 'x' and shard > 3"), "n") is None and numbered_in_files(made, "n") is None
    assert {r.n for r in numbered_in_files(files, "n").collect()} == set(range(500))
    for docs in (files, files.where("shard > 3"), made):
        placed = [(r.shard, r.slot) for r in shard_documents(docs, 7).collect()]
        n = docs.count()
        assert sorted(placed) == sorted((i % 7, i // 7) for i in range(n))
    assert shard_documents(files.limit(0)).count() == 0


def test_shares_and_quotas_add_up():
    sizes, weights = np.array([10.0, 1000, 500, 0]), np.array([1.0, 1, 2, 3])
    share = capped_shares(sizes, weights)
    assert abs(share.sum() - 1510) < 1e-6 and share[0] == 30 and share[3] == 0
    dealt = split_quotas(np.array([5, 0, 70, 31]), 7, 1)
    assert dealt.sum(axis=1).tolist() == [5, 0, 70, 31] and set(dealt.sum(axis=0)) <= {15, 16}


def test_mix_meets_targets(spark):
    r = random.Random(1)
    rows = [(i, " ".join("w" * r.randrange(1, 60)), r.choice(["a", "a", "a", "b", None])) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None, "b"), (998, "", "c")], "doc_id long, text string, source string")
    plan = plan_mix(docs, shard_words=2000).docs.select("source", "mix.*").toPandas()
    plan["taken"] = plan["size"] * plan["draws"]
    assert plan["draws"].max() <= 3
    for _, rows_ in plan.groupby(plan["source"].fillna("~")):
        assert abs(rows_["taken"].sum() - rows_["target"].iloc[0]) <= 0.01 * rows_["target"].iloc[0] + 1
    mixed = mixed_documents(docs, shard_words=2000)
    assert mixed.columns == docs.columns and mixed.count() == plan["draws"].sum()
    assert mixed_documents(docs.limit(0)).count() == 0


def test_votes_learn_which_rule_to_trust():
    r = np.random.default_rng(1)
    bad = r.random(4000) < 0.2
    right = np.where(bad, -1, 1)[:, None] * np.where(r.random((4000, 3)) < 0.95, 1, -1)
    noise = np.where(r.random((4000, 1)) < 0.5, 1, -1)
    patterns, counts = np.unique(np.hstack([right, noise]), axis=0, return_counts=True)
    model = fit_votes(patterns, counts)
    assert abs(model.good - 0.8) < 0.05
    assert model.table[1, 0, 2] > 0.9 and abs(model.table[1, 3, 2] - 0.5) < 0.1


def test_quality_measures_and_verdicts(spark):
    r = random.Random(3)
    prose = lambda: "\n".join(" ".join(f"word{r.randrange(9999)}" for _ in range(9)) + "." for _ in range(9))
    rows = [(i, prose()) for i in range(60)] + [(100 + i, prose().replace(" ", "### ")) for i in range(9)]
    rows += [(200, "a b c " * 40), (201, None), (202, ""), (203, "é# x\né# x\n\n \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.quality for r in with_quality(docs).collect()}
    assert [got[203][m] for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [4, 6, 2, 1, 0]
    assert got[200].n_repeat_words == 120 and got[200].base_failed and got[201].n_words == 0
    assert {r.doc_id for r in good_documents(docs).collect()} == set(range(60))
    assert good_documents(docs.limit(0)).count() == 0


def test_archives_store_equal_payloads_once(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
    rows = [(1, "u:1", page), (5, "u 5", page), (3, None, page), (4, "u:4", "short"), (2, "u:2", "short"), (6, "u", None), (None, "n", page)]
    path = f"file://{tmp_path}/archives"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {(r.record_id, r.record_type): r for r in read_archives(spark, path).collect()}
    assert len(found) == 7
    assert bytes(found["<urn:page:5>", "response"].payload).decode() == page
    again = found["<urn:page:1>", "revisit"]
    assert again.refers_to == "<urn:page:5>" and again.payload is None and again.payload_length == len(page.encode())
    assert again.payload_digest == "sha1:" + hashlib.sha1(page.encode()).hexdigest()
    assert read_archives(spark, path).where("record_type = 'revisit'").count() == 2


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, "a b c", "s", i, f"t{i}", "own") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key long, target string, mix string")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == rows
    assert plan_mix(docs).docs.columns == [*docs.columns[:-1], "mix"]


def test_mix_report_counts_the_mix_itself(spark):
    rows = [(i, f"s{i % 3}", "word " * (i % 7)) for i in range(300)] + [(7, "s1", "")] * 2 + [(300, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    report = mix_report(docs, shard_words=200).collect()
    assert sorted(r.doc_id for r in report) == sorted(r[0] for r in rows)
    shards = mixed_documents(docs, shard_words=200).rdd.glom().collect()
    assert len(shards) > 1 and sum(r.taken for r in report) == sum(len((d.text or "").split()) for part in shards for d in part)
    drawn = {d.doc_id for part in shards for d in part}
    for r in report:
        assert (r.shard is not None) == (r.doc_id in drawn) or r.doc_id == 7
        assert r.shard is None or shards[r.shard][r.position].doc_id == r.doc_id
