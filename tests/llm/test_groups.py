"""Similarity operators against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash

from rivulet.llm import embeddings, fingerprints, jaccard


def _components(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_similar_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", " \t ", "one", "One", "one two", "one two three four", "ONE two three four"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(60)]
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 5):
            near = list(base)
            for _ in range(changes):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, point string")
    for size, percent in ((4, 85), (5, 80)):
        sets = {}
        for i, t in enumerate(texts):
            w = (t or "").lower().split()
            sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        link = lambda a, b: a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        want = _components(sorted(sets), link)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, size, percent).collect()}
        assert got == {i: (len(s), want[i]) for i, s in sets.items()}
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


def test_crowded_blocks_are_searched_in_parts(spark, monkeypatch):
    """Two large groups of near copies and single texts share one passage; no part holds a whole block."""
    rng = random.Random(5)
    monkeypatch.setattr(jaccard, "_CHUNK", 30)
    dealt = []
    chunked = jaccard._chunked
    monkeypatch.setattr(jaccard, "_chunked", lambda rows: dealt.append(chunked(rows)) or dealt[-1])
    passage = [f"p{i}" for i in range(30)]
    texts = []
    for copies in (150, 60, *[1] * 12, 2, 2):
        own = [f"w{rng.randrange(10**6)}" for _ in range(8)]
        for _ in range(copies):
            near = passage + own
            near[rng.randrange(35, 38)] = f"w{rng.randrange(10**6)}"
            texts.append(" ".join(near))
    rng.shuffle(texts)
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in map(str.split, texts)]
    want = list(range(len(texts)))
    for a in want[:]:
        near = {want[b] for b in range(len(texts)) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
        want = [min(near) if group in near else group for group in want]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, 3, 75).collect()}
    assert got == dict(enumerate(want))
    assert len(set(want)) > 10
    for rows in dealt:
        assert rows.where("chunks > 1").count()
        assert rows.groupBy("block").count().agg({"count": "max"}).first()[0] <= 100


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(0, 1, None), (1, 1, [0.0] * 8), (2, 1, [1.0] * 7 + [float("nan")]), (3, None, [1.0] * 8), (4, 1, [None] + [1.0] * 7)]
    for center in rng.standard_normal((6, 8)):
        for k in range(8):
            values = center if k < 2 else center + rng.standard_normal(8) * 0.1
            rows.append((len(rows), 1 + k % 2, values.tolist()))
    rows += [(len(rows) + k, 1, [float(k), 1.0, 2.0]) for k in range(3)] + [(len(rows) + 3, 1, [1e200, 1e200, 2e200])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    good = {i: ((label, len(v)), np.array(v) / max(v, key=abs)) for i, label, v in rows[5:]}
    good = {i: (kind, v / np.linalg.norm(v) * np.sign(rows[i][2][np.abs(v).argmax()])) for i, (kind, v) in good.items()}
    link = lambda a, b: a != b and a in good and b in good and good[a][0] == good[b][0] and good[a][1] @ good[b][1] >= 0.98
    want = _components([r[0] for r in rows], link)
    got = {r.vec_id: r for r in embeddings.near_vectors(df, recall=0.999999).collect()}
    for i, _, _ in rows:
        assert got[i].n_links == sum(link(i, j) for j in want), i
        assert (got[i].component_id, got[i].kept) == (want[i], want[i] == i)
    assert embeddings.near_vectors(df.limit(0)).count() == 0


def test_links_within_one_crowded_bucket(spark, monkeypatch):
    """More near copies than a block holds, so that blocks are searched against each other."""
    monkeypatch.setattr(embeddings, "_BLOCK", 16)
    rng = np.random.default_rng(8)
    center = rng.standard_normal(24)
    near = [center + rng.standard_normal(24) * 0.14 for _ in range(100)]
    df = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(near)], "vec_id long, label string, embedding array<double>")
    unit = np.array([v / np.linalg.norm(v) for v in near])
    linked = unit @ unit.T >= 0.98
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(df, recall=0.9999999).collect()}
    assert got == {i: int(linked[i].sum()) - 1 for i in range(100)} and 0 < linked.mean() < 1


def test_fingerprints_within_radius_match_brute_force(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values[:40] for k in (1, 3, 4)]
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in values + values[:5] + [None]], "fingerprint long")
    near = {(r.a, r.b): r.distance for r in fingerprints.within_radius(df, 3).collect()}
    bits = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    assert near == {(a, b): bits(a, b) for a in values for b in values if a < b and bits(a, b) <= 3}


def test_edited_texts(spark):
    texts = {7: "alpha beta gamma delta " * 8, 3: None, 90: "", 12: "alpha beta gamma delta " * 8, 40: "ñandú " * 30}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.compare_edited(df).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[following] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[7].fingerprint == got[12].fingerprint and got[3].fingerprint == got[90].fingerprint
    assert fingerprints.compare_edited(df.limit(0)).count() == 0


def _simhash(text):
    """The fingerprint word pair by word pair, one bit at a time."""
    words = re.split(r"[ \t\n\x0b\f\r]+", text)
    votes, total = [0] * 64, 0
    for a, b in zip(words, [*words[1:], None]):
        value = xxhash.xxh64_intdigest(a.encode(), 42)
        if b is not None:
            value = xxhash.xxh64_intdigest(b.encode(), value)
        weight = min(len(a) + len(b or ""), 16) + 1
        total += weight
        for bit in range(64):
            votes[bit] += weight * (value >> bit & 1)
    return sum((2 * v > total) << bit for bit, v in enumerate(votes))


def test_edited_fingerprints_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_RUN", 4)
    rng = random.Random(6)
    texts = ["", "one", "é à  ü\n"] + [" ".join(rng.choice(["red", "green", "blue", "日本"]) for _ in range(rng.randrange(40))) for _ in range(40)]
    ids = sorted(rng.sample(range(60), 40)) + [900, 901, 5000]
    docs = spark.createDataFrame([*zip(ids, texts), (None, "no id")], "doc_id long, text string")
    below = dict(zip(ids, [texts[-1], *texts[:-1]]))
    like = lambda a, b: max(0.0, 1 - (a ^ b).bit_count() / 32)
    rows = fingerprints.compare_edited(docs).collect()
    assert sorted(r.doc_id for r in rows) == ids
    for r in rows:
        text, following = texts[ids.index(r.doc_id)], below[r.doc_id]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        own, other = _simhash(text), _simhash(edited)
        assert (r.fingerprint, r.edited_fingerprint) == (f"{own:016x}", f"{other:016x}")
        assert (r.near_edited, r.near_next) == (like(own, other), like(own, _simhash(following)))
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
