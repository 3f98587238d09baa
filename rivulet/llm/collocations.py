"""Phrases whose words stand together far more often than chance would have it, counted exactly.

A sample of the documents proposes frequent phrases. A full pass counts these and their negative border, the
phrases that were not proposed although both of their parts were (all words but the last, all but the first). When
a border phrase turns out to be frequent, longer phrases around it may have gone uncounted.

These passes count hashes, which are far smaller than phrases. A last pass counts by their text the phrases
found frequent, and with them every uncounted one that what is known leaves possible, which closes the search. So no
frequent phrase is missed whatever the sample held; a poor one only costs time. Between passes, phrases reach the tasks
as a bitmap of fixed size. A bit that is set by chance makes a pass count more phrases than needed and changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.bytewords import mixed, text_slices, word_hashes
from rivulet.llm.storage import stored

SPACES = b" \t"
BREAKS = b".,;:!?\n\v\f\r"
#: Size of the proposal bitmap: 2^27 bits are 16 MB. Spark builds it in chunks of 2^15 bits.
FILTER_BITS = 27
#: Leading bits of a hash that are counted. More would only add to the shuffle, as the bitmap keeps the first of them.
COUNTED_BITS = 40
_CHUNK_BITS = 15
_PHRASES = "lang string, phrase string, words int, n long"
#: Parts of a language's phrases that are ranked separately before the best of all are.
_RANKED_PARTS = 64


@dataclass(frozen=True)
class _Words:
    """The words of some texts in order, each followed by one space in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lang: np.ndarray
    #: Whether a word and its successor stand in the same piece of the same text.
    joined: np.ndarray


def _split_words(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> _Words:
    kind = np.zeros(256, np.uint8)
    kind[np.frombuffer(SPACES, np.uint8)] = 1
    kind[np.frombuffer(BREAKS, np.uint8)] = 2
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    kinds = kind[data]
    solid = kinds == 0
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | border[1:-1]
    last[:-1] &= ~solid[1:] | border[1:-1]
    first = np.flatnonzero(first)
    sizes = np.flatnonzero(last) + 1 - first
    ends = np.cumsum(sizes + 1) - 1
    out = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    out[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = lower[data[solid]]
    piece = np.cumsum(kinds == 2)[first]
    text = np.searchsorted(offsets, first, "right") - 1
    return _Words(out, ends - sizes, ends, langs[text], (piece[1:] == piece[:-1]) & (text[1:] == text[:-1]))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct value the place of one occurrence, and how often it occurs."""
    coded = pa.array(values).dictionary_encode()
    number = coded.indices.to_numpy(zero_copy_only=False)
    at = np.zeros(len(coded.dictionary), np.int64)
    at[number] = np.arange(len(values))
    return at, np.bincount(number, minlength=len(at))


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` from ``starts`` to ``ends`` as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    picked = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(picked)])


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _word_hashes(words: _Words, names: list[str]) -> np.ndarray:
    langs = np.array([zlib.crc32(n.encode()) for n in names], np.uint64)
    return mixed(word_hashes(words.data, np.array([0, len(words.data)]), fold_case=False)[0] ^ langs[words.lang])


def _levels(words: _Words, own: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words, the hash of the phrase that begins at each word and whether it stays in one piece."""
    hashes, linked = own, np.ones(len(own), bool)
    yield 1, hashes, linked
    for size in range(2, min(longest, len(own)) + 1):
        hashes = mixed(hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + own[size - 1 :])
        linked = linked[:-1] & words.joined[size - 2 :]
        yield size, hashes, linked


def _both(parts: np.ndarray) -> np.ndarray:
    return parts[:-1] & parts[1:]


def _chosen(words: _Words, own: np.ndarray, longest: int, proposed: np.ndarray | None):
    """As ``_levels``, with the phrases that are counted by their hash: all, or those whose parts were ``proposed``.

    The rule looks at hashes alone, so all tasks and passes agree.
    """
    for size, hashes, linked in _levels(words, own, longest):
        counted = linked if size == 1 or proposed is None else linked & _both(in_sample)
        in_sample = counted & _has(proposed, hashes) if proposed is not None else counted
        yield size, hashes, linked, counted


def _hash_counts(words: _Words, own: np.ndarray, longest: int, proposed: np.ndarray | None) -> pa.RecordBatch:
    """Count phrases by their hash."""
    chosen = np.concatenate([hashes[counted] for _, hashes, _, counted in _chosen(words, own, longest, proposed)])
    chosen = (chosen >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)
    at, count = _distinct(chosen)
    return pa.RecordBatch.from_arrays([pa.array(chosen[at]), pa.array(count)], names=["hash", "n"])


def _text_counts(
    words: _Words, own: np.ndarray, names: list[str], longest: int, proposed: np.ndarray, frequent: np.ndarray
) -> pa.RecordBatch:
    """Count phrases that are or may be frequent by their text; a row of 0 words holds all words of a language.

    A phrase that was not counted by its hash may be frequent if its parts may.
    """
    chosen, begins, sizes = [], [], []
    for size, hashes, linked, counted in _chosen(words, own, longest, proposed):
        possible = linked if size == 1 else linked & _both(held)
        held = possible & (~counted | _has(frequent, hashes))
        begins.append(np.flatnonzero(held))
        chosen.append(hashes[begins[-1]])
        sizes.append(np.full(len(begins[-1]), size, np.int32))
    at, count = _distinct(np.concatenate(chosen))
    begin, size = np.concatenate(begins)[at], np.concatenate(sizes)[at]
    total = np.bincount(words.lang, minlength=len(names))
    langs = np.flatnonzero(total)
    phrases = _spans(words.data, words.starts[begin], words.ends[begin + size - 1]).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(names, pa.string()).take(pa.array(np.concatenate([words.lang[begin], langs]))),
            pa.concat_arrays([phrases, pa.array([""] * len(langs), pa.string())]),
            pa.array(np.concatenate([size, np.zeros(len(langs), np.int32)])),
            pa.array(np.concatenate([count, total[langs]])),
        ],
        names=["lang", "phrase", "words", "n"],
    )


def _pass(docs: DataFrame, count, schema: str, *filters: np.ndarray | None) -> DataFrame:
    """Apply ``count`` (words, their hashes, language names, bitmaps) to the whole texts of ``docs``, some at a time."""
    context = docs.sparkSession.sparkContext
    shared = [None if f is None else context.broadcast(f) for f in filters]

    def run(batches):
        bitmaps = [None if f is None else f.value for f in shared]
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            names, langs = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(1)):
                words = _split_words(data, offsets, langs[first : first + len(offsets) - 1])
                if len(words.starts):
                    yield count(words, _word_hashes(words, names), names, *bitmaps)

    return docs.mapInArrow(run, schema)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """The bits of column ``hash``; what reaches the driver has a fixed size, whatever the number of rows."""
    place = F.shiftright("hash", COUNTED_BITS - FILTER_BITS)
    chunks = hashes.groupBy(F.shiftright(place, _CHUNK_BITS).alias("chunk")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << _CHUNK_BITS) - 1))).alias("bits")
    )
    bits = np.zeros((1 << FILTER_BITS - _CHUNK_BITS, 1 << _CHUNK_BITS - 3), np.uint8)
    for row in chunks.collect():
        bits[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def frequent_phrases(
    docs: DataFrame, at_least: int = 100, longest: int = 5, sample: float = 0.1, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """``(lang, phrase, words, n)`` for every phrase of 1 to ``longest`` words that occurs ``at_least`` times.

    Counts are exact and per language, a null one being ``und``. A row with 0 words and an empty phrase holds the
    number of all words of a language. Texts are cut at ``BREAKS``, which no phrase crosses; A-Z count as a-z, and
    a null text as empty. An empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))

    def hashed(part: DataFrame, size: int, least: int, *filters: np.ndarray | None) -> DataFrame:
        count = lambda words, own, names, proposed: _hash_counts(words, own, size, proposed)
        return _pass(part, count, "hash long, n long", *filters).groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    proposed = _bitmap(hashed(rows.sample(sample, seed=17), longest - 1, max(2, int(at_least * sample * 0.8)), None))
    frequent = _bitmap(hashed(rows, longest, at_least, proposed))
    spelled = _pass(rows, lambda words, own, names, *bits: _text_counts(words, own, names, longest, *bits), _PHRASES, proposed, frequent)
    summed = spelled.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return stored(summed.where((F.col("n") >= at_least) | (F.col("words") == 0)), "phrases")


def _part(first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(phrases: DataFrame, top: int, nested_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts let expect.

    ``phrases`` is what ``frequent_phrases`` returns. A phrase (a occurrences) cut in two parts (l and r) scores
    floor(1000 * a * n / (l * r)) with n words in all; its worst cut counts, the first of equals. A phrase is left
    out when a longer one around it has at least ``nested_percent`` % of its occurrences. Returns lang, rank (from
    1), phrase, a, l, r, n and score; equal scores are ordered by a, then by the phrase's bytes.
    """
    known = phrases.where("words > 0").select("lang", "phrase", F.col("n").alias("f"))
    long = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = long.select("*", cut).select(
        "lang", "phrase", "a", "cut",
        _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"),
    )
    # Stored on its own, this small table has a known size, so it need not be shuffled by language.
    totals = stored(phrases.where("words = 0").select("lang", F.col("n").alias("all_words")), "language_words")
    parts = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    # Whole-number arithmetic on decimals, as the products pass 64 bits.
    score = F.expr("cast(1000 as decimal(38,0)) * cast(a as decimal(38,0)) * all_words div (cast(l as decimal(38,0)) * r)")
    scored = parts.groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")
    )
    # Any phrase around another is at most as frequent as one that is longer by a single word.
    inner = F.explode(F.array(_part(1, F.col("words") - 1), _part(2, F.col("words") - 1))).alias("phrase")
    around = long.where("words > 2").select("lang", "a", inner).groupBy("lang", "phrase").agg(F.max("a").alias("outer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (100 * F.col("outer") < nested_percent * F.col("a"))
    )
    order = [F.desc("worst.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))
    best = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
