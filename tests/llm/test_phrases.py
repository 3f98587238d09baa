"""Phrase mining against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rivulet.llm import collocations


def _brute_force(rows, at_least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        best = []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            n = totals[lang]
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(best)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("sample", [1.0, 0.3, 0.0])
def test_collocations_match_brute_force_whatever_the_sample(spark, sample):
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma", "délta", "eta x", "theta", "日本"]
    rows = [("en", None), ("de", ""), (None, "  \t "), ("en", "one,two. three!"), ("", "alpha beta alpha beta alpha beta")]
    for _ in range(250):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randrange(30)))
        rows.append((rng.choice(["en", "de", None, "und"]), text + rng.choice(["", "new york city hall opens"])))
    # One text alone makes these words frequent, so a sample without it must miss them.
    rows.append(("de", "rare bird song at dawn " * 40))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    found = collocations.frequent_phrases(docs, at_least=15, longest=5, sample=sample)
    got = sorted(tuple(r) for r in collocations.collocations(found, top=40).collect())
    assert got == _brute_force(rows, 15, 5, 40)
    assert any(r[2].startswith("rare bird") for r in got) and any(r[2] == "new york city hall opens" for r in got)


def test_texts_are_read_three_times_even_when_the_sample_missed_phrases(spark, monkeypatch):
    docs = spark.createDataFrame([("en", "rare bird song at dawn " * 20), (None, None), (None, "rare bird")], "lang string, text string")
    passes, one = [], collocations._pass
    monkeypatch.setattr(collocations, "_pass", lambda *args: passes.append(args) or one(*args))
    found = collocations.frequent_phrases(docs, at_least=20, sample=0.0).where("words = 5").collect()
    assert [(r.lang, r.phrase, r.n) for r in found] == [("en", "rare bird song at dawn", 20)] and len(passes) == 3


def test_only_the_leading_bits_of_hashes_are_shuffled():
    text = np.frombuffer(b"rare bird song rare", np.uint8)
    words = collocations._split_words(text, np.array([0, len(text)]), np.zeros(1, np.int64))
    counts = collocations._hash_counts(words, collocations._word_hashes(words, ["en"]), 2, None).to_pydict()
    assert sorted(counts["n"]) == [1, 1, 1, 1, 1, 2]
    assert all(0 <= h < 1 << collocations.COUNTED_BITS for h in counts["hash"])


def test_no_documents_give_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(collocations.frequent_phrases(empty), 10).count() == 0
