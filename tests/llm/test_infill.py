"""Fill-in-the-middle examples against a plain version on whole strings, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rivulet.llm import infill

# Made-up texts with odd characters, markers of their own and very long words.
TEXTS = [None, "", "a", "é", "abc def", "say <P> twice", "<<S", "x<M", "日本語 text 12", "word" * 9000, "a b\n" * 9000, "é" * 20000]


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [7, 16 << 10])
def test_examples_match_plain_strings(spark, frame_bytes):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("abcXYZ  <>PSM12é語\n") for _ in range(rng.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, frames int")
    examples = infill.fill_in_middle(infill.frame_texts(docs, frame_bytes=frame_bytes)).collect()
    assert len(examples) == len(texts)
    forms = set()
    for r in examples:
        output = b"".join(infill.read_frames(bytes(f) for f in r.frames))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, output.decode()) == _expected(r.doc_id, texts[r.doc_id])
        assert infill.restored(output, r.form).decode() == (texts[r.doc_id] or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_digests_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(7, "some text"), (7, "some text"), (None, "no id")], "doc_id long, text string")
    found = infill.with_digests(infill.fill_in_middle(infill.frame_texts(docs))).collect()
    assert len(found) == 3
    for r in found:
        text = "no id" if r.doc_id is None else "some text"
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert infill.fill_in_middle(infill.frame_texts(docs.limit(0))).count() == 0
