"""Exact duplicates across loads against a dictionary, and the perfect hash itself."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from rivulet.llm import jobs, known_texts


def test_perfect_hash_gives_every_digest_its_own_slot():
    for size in (1, 2, 3, 50, 5000):
        digests = np.random.default_rng(size).integers(0, 1 << 63, (size, 4), dtype=np.uint64)
        seeds, shifts = known_texts.perfect_hash(digests)
        assert sorted(known_texts.slots(digests, seeds, shifts, size).tolist()) == list(range(size))


def _docs(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a b", "A b"] + [f"text {rng.randrange(60)}" for _ in range(200)]
    rows = [(i, t, i) for i, t in enumerate(texts + ["hot   text"] * 100)]
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id long, text string, digest int")


def test_groups_match_a_dictionary_whatever_came_first(spark, monkeypatch):
    monkeypatch.setattr(known_texts, "SHARD_DIGESTS", 7)
    rows, docs = _docs(spark)
    digests = known_texts.text_digests(docs)
    for border in (-1, 40, 120, 1000):
        history, new = digests.where(f"id <= {border}"), digests.where(f"id > {border}")
        groups = {}
        for i, text, _ in sorted(rows):
            groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
        want = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).digest()) for t, ids in groups.items() for i in ids}
        got = {r.id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in known_texts.exact_groups(new, history).collect()}
        assert got == want


def test_a_later_load_with_a_smaller_id_does_not_replace_what_stayed(spark):
    digests = known_texts.text_digests(spark.createDataFrame([(5, "x"), (1, "x"), (2, "y")], "doc_id long, text string"))
    got = {r.id: (r.keep_id, r.kept) for r in known_texts.exact_groups(digests.where("id < 5"), digests.where("id = 5")).collect()}
    assert got == {5: (5, True), 1: (5, False), 2: (2, True)}


def test_repeated_and_missing_ids_keep_exactly_one_row(spark):
    rows = [(3, "x"), (3, "x"), (None, "x"), (None, "y"), (None, "y")]
    digests = known_texts.text_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    found = known_texts.exact_groups(digests.where("id = 3"), digests.where("id is null")).collect()
    assert sorted((r.keep_id is None, r.group_size) for r in found) == [(True, 2), (True, 2), (True, 3), (True, 3), (True, 3)]
    assert sum(r.kept for r in found) == 2


def test_a_stored_table_is_grouped_whole(spark, tmp_path):
    rows, docs = _docs(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.exact_duplicates(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    assert all(r.keep_id <= r.doc_id and r.kept == (r.keep_id == r.doc_id) for r in found)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert jobs.exact_duplicates(spark, f"{tmp_path}/none").count() == 0
