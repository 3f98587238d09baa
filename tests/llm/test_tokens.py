"""Encoding, record files and packing, against the tokenizers library and by exact round trips."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import bpe, encoding, packing, records
from rivulet.llm.checksums import crc32c
from rivulet.llm.encoding import default_tokenizer, read_tokenizer, text_encoder

# Made-up texts with odd white space, other scripts, special tokens' strings and control characters.
ODD = [
    None, "", "   ", "Hello world, it's 12³ o'clock", "a<|endoftext|> b <|startoftext|>c", "ΑΣ ΣΑΣ İstanbul ＡＢＣ 日本語",
    "x\n y\t z  \r\n", "a\x1cb \x00 c", "éa aaaaaaa aaaaaaaaaaaaaaa hahahahaha", "word " * 3000, "nospaces" * 500,
]


def _texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("abcd eéf!'12st  \n") for _ in range(120)) for _ in range(200)]


def _docs(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "doc_id long, text string")


def test_bpe_matches_the_library_and_decodes_the_same(spark):
    path = default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in bpe.encode_texts(_docs(spark), path).collect()}
    assert len(rows) == len(_texts())
    for i, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(rows[i].ids), "<u4").tolist() == ids, repr(text)
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_long_words_merge_like_the_library():
    """A word of 100,000 random letters; its cost grows hardly faster than its length."""
    path = default_tokenizer("word_bpe_49k.json")
    rng = random.Random(9)
    words = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("ab", "etaoinshr") for n in (3, 40, 100_000)]
    library = Tokenizer.from_file(path)
    for word, ids in zip(words, bpe.WordEncoder(read_tokenizer(path)).encode(words)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_new_words_cost_little_more_than_in_the_library(monkeypatch):
    """60,000 different words, of which most need merging."""
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")
    path = default_tokenizer("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.WordEncoder(read_tokenizer(path))
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(6, 14))) for _ in range(60_000)]
    texts = [" ".join(words[k : k + 1000]) for k in range(0, len(words), 1000)]
    begin = time.process_time()
    found = encoder.encode(texts)
    middle = time.process_time()
    wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
    end = time.process_time()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == wanted
    assert middle - begin < 2.5 * (end - middle)


def test_words_of_all_lengths_and_scripts_match_the_library():
    """Made-up words around the length from which they are merged one by one, mixed with signs and other scripts."""
    path = default_tokenizer("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.WordEncoder(read_tokenizer(path))
    rng = random.Random(6)
    letters = ["etaoinshr", "ab", "'stredvm \"", "éßÀ×÷²¼ªº1a'’“", "日本語中文字的", "привет", "ȺƁİa'"]
    texts = ["".join(rng.choices(own, k=k)) for own in letters for k in (1, 2, 9, 85, 86, 255, 256, 257, 700) for _ in range(5)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_cut_texts_encode_like_whole_ones():
    path = default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [t or "" for t in _texts()]
    with text_encoder(read_tokenizer(path)) as encoder:
        got = encoder.encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_met_lately_are_not_encoded_again(monkeypatch):
    """Also when pieces are forgotten between calls, every text has the library's ids."""
    monkeypatch.setattr(encoding, "REMEMBERED", 40)
    path = default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoder = encoding.TextEncoder(read_tokenizer(path))
    encode, asked = encoder._encode_pieces, []
    monkeypatch.setattr(encoder, "_encode_pieces", lambda pieces: asked.extend(pieces) or encode(pieces))
    for k in range(12):
        texts = ["so the usual words, again", " ".join(f"w{k}x{i}" for i in range(9)), f"two  spaces {k}\n \n", ""]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert len(encoder._pieces) <= 40
    assert asked.count("usual") == asked.count("again") == 1


def test_crc32c_known_values():
    assert [hex(v) for v in crc32c([b"123456789", b"\0" * 32, b"a", b""])] == ["0xe3069283", "0x8a9136aa", "0xc1d04330", "0x0"]


def test_records_round_trip_shuffle_and_damage(spark, tmp_path):
    docs = _docs(spark)
    index = records.write_records(docs, f"file://{tmp_path}/out", default_tokenizer("byte_bpe_50k.json"), 2)
    library = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(_texts())}
    shuffled = records.read_records(index.orderBy(F.rand(1)))
    assert {r.doc_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in shuffled.collect()} == want
    start = 0
    for row in records.with_start(index, index).orderBy("doc_id").collect():
        assert row.start == start
        start += row.n_tokens
    name = index.orderBy("doc_id").first().file.removeprefix("file://")
    with open(name, "r+b") as file:
        file.seek(12)
        file.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index).collect()


def test_empty_tables(spark):
    none = _docs(spark).limit(0)
    path = default_tokenizer("byte_bpe_50k.json")
    assert bpe.encode_texts(none, default_tokenizer("word_bpe_49k.json")).count() == 0
    assert packing.pack(packing.token_pieces(none, path, 64, 0), 64).count() == 0


def test_pieces_and_places(spark):
    path = default_tokenizer("byte_bpe_50k.json")
    pieces = packing.token_pieces(_docs(spark), path, 64, 0)
    rows = packing.pack(pieces.withColumn("note", F.lit("x")), 64).orderBy("doc_id", "piece").collect()
    library = Tokenizer.from_file(path)
    at = 0
    for i, text in enumerate(_texts()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = [r for r in rows[at:] if r.doc_id == i]
        at += len(own)
        assert len(own) == -(-len(ids) // 64) and all(r.length == 64 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_tasks_hold_one_python_worker(spark, monkeypatch):
    plans, store = [], packing.stored
    monkeypatch.setattr(packing, "stored", lambda df, job: plans.append(df._jdf.queryExecution().toString()) or store(df, job))
    packing.pack(packing.token_pieces(_docs(spark), default_tokenizer("byte_bpe_50k.json"), 64, 0), 64)
    steps = [p.partition("== Physical Plan ==")[2].count("MapInArrow") for p in plans]
    assert max(steps) == 1 and sum(steps) == 2


def test_plan_is_near_the_lower_bound():
    lengths = np.random.default_rng(1).integers(1, 513, 20_000)
    plan = packing.sequence_plan(np.bincount(lengths, minlength=513))
    assert sum(sum(p) * n for p, n in plan.items()) == lengths.sum()
    # Half of these pieces exceed half a sequence, so the bound by volume cannot be reached exactly.
    assert sum(plan.values()) <= 1.01 * lengths.sum() / 512


def test_the_tokenizer_folder_comes_from_the_environment():
    assert default_tokenizer("x.json") == os.path.join(os.environ["TOKENIZER_DIR"], "x.json")


def test_an_unused_encoder_is_forgotten_and_made_again(monkeypatch):
    monkeypatch.setattr(encoding, "IDLE_SECONDS", 0.05)
    content = encoding.read_tokenizer(encoding.default_tokenizer("byte_bpe_50k.json"))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["two words", None]})
    before = list(encoding.encoded_rows([batch], content))
    assert content in encoding._encoders
    time.sleep(0.5)
    assert not encoding._encoders
    assert list(encoding.encoded_rows([batch], content)) == before
