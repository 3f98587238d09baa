"""64-bit SimHash fingerprints of texts, and the search for fingerprints that differ in few bits.

Every pair of neighbouring words is a term; its hash votes for or against each bit, once for every time it
occurs and more for rarer, longer terms. Similar texts share most votes and so most bits. Everything here is
Spark SQL: votes are sums, and two bits share one sum (32 bits each), so a document needs 32 sums.

The search cuts fingerprints into blocks. Two fingerprints within the radius must agree on some of the blocks
entirely, so joining on every choice of that many blocks finds all of them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import stored

_PAIRED_BITS = (1 << 32) + 1
#: Documents that one task orders together when neighbours are looked up.
_RUN = 2048


def terms(text: Column) -> Column:
    """Neighbouring word pairs of a text, as an array of structs; a text's last word is paired with null."""
    words = F.split(text, r"\s+")
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))).alias("b"))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (long) for every distinct value of ``keys``; ``keys`` identify a text.

    A null or empty text has the fingerprint of one empty word. Equal texts have equal fingerprints. Rows that
    repeat the keys vote together.
    """
    pairs = texts.select(*keys, F.explode(terms(F.coalesce(F.col(text), F.lit("")))).alias("term"))
    weight = F.least(F.length("term.a") + F.coalesce(F.length("term.b"), F.lit(0)), F.lit(16)).cast("long") + 1
    hashed = pairs.select(*keys, weight.alias("weight"), F.xxhash64("term.a", "term.b").alias("hash"))
    votes = [
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit(_PAIRED_BITS)) * F.col("weight")).alias(f"v{bit}")
        for bit in range(32)
    ]
    counted = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    value = F.lit(0).cast("long")
    for bit in range(32):
        low = F.col(f"v{bit}").bitwiseAND(F.lit((1 << 32) - 1))
        high = F.shiftrightunsigned(f"v{bit}", 32)
        for votes_for, place in ((low, bit), (high, bit + 32)):
            value = value.bitwiseOR(F.shiftleft((votes_for * 2 > F.col("total")).cast("long"), place))
    return counted.select(*keys, value.alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """The share of equal bits, stretched so that unrelated fingerprints (half the bits) score 0."""
    distance = F.bit_count(F.col(a).bitwiseXOR(F.col(b)))
    return F.greatest(F.lit(0.0), 1 - distance / F.lit(32.0))


def hex_fingerprint(column: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the next row in descending order of ``key``; the last row's next is the first.

    ``key`` must be unique and not null. Rows are ordered within even ranges of the key, so no task sorts the whole
    table. Only the last row of a range looks for its next one elsewhere, among the first rows of the ranges. So each
    row is shuffled once, and a few are twice.
    """
    low, high, count = docs.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    if not count:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    width = max(1, (high - low + 1) * _RUN // count)
    ranged_key = F.floor((F.col(key) - F.lit(low)) / F.lit(width))
    ranged = docs.withColumn("_range", ranged_key).where("_range is not null")
    order = Window.partitionBy("_range").orderBy(F.desc(key))
    names = [f"next_{c}" for c in columns]
    ordered = ranged.select(
        "*", F.lag(key).over(order).alias("_above"), F.lead(key).over(order).alias("_below"),
        *[F.lead(c).over(order).alias(n) for c, n in zip(columns, names)],
    )
    tops = docs.groupBy(ranged_key.alias("_range")).agg(F.max(key).alias("_top"))
    below = F.lead("_top").over(Window.orderBy(F.desc("_range")))
    follows = tops.select("_range", F.coalesce(below, F.lit(high)).alias("_top"))
    # All three uses of ``ordered`` read the same shuffled rows; a filter on a row number would give one its own shuffle.
    heads = ordered.where("_above is null").select(F.col(key).alias("_top"), *[F.col(c).alias(n) for c, n in zip(columns, names)])
    lasts = ordered.where("_below is null").select(*docs.columns, "_range").join(follows, "_range").join(heads, "_top")
    return ordered.where("_below is not null").select(*docs.columns, *names).union(lasts.select(*docs.columns, *names))


def within_radius(found: DataFrame, radius: int = 3, extra_blocks: int = 2) -> DataFrame:
    """All pairs ``(a, b, distance)`` of different values of ``fingerprint`` at most ``radius`` bits apart.

    ``found`` may repeat fingerprints; each value is searched once, whatever the number of texts that share it.
    The 64 bits are cut into ``radius + extra_blocks`` blocks and each choice of ``extra_blocks`` of them is a
    table keyed by their bits. A pair is kept only from the first table where it meets, so none repeats.
    """
    blocks = radius + extra_blocks
    borders = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(borders, borders[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(masks, extra_blocks))]
    value = F.col("fingerprint")
    keyed = F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)
    ]))
    tables = stored(found.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    tables = tables.select("fingerprint", keyed.alias("key")).select("fingerprint", "key.table", "key.bits")
    a, b = tables.toDF("a", "table", "bits"), tables.toDF("b", "table", "bits")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    met = F.lit(len(signed))
    for i, mask in reversed(list(enumerate(signed))):
        met = F.when(differing.bitwiseAND(F.lit(mask)) == 0, i).otherwise(met)
    near = a.join(b, ["table", "bits"]).where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= radius))
    return near.where(F.col("table") == met).select("a", "b", F.bit_count(differing).alias("distance"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text of ``docs`` (doc_id, text) and an edited copy, and compare both ways.

    The copy's last third is replaced by the beginning of the next document in descending doc_id order.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    pairs = with_next(rows, "doc_id", ["doc_id", "text"])
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    both = pairs.select("doc_id", "next_doc_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    both = both.withColumn("edited_sha256", F.sha2("edited", 256))
    keys = ["doc_id", "next_doc_id", "n_chars", "edited_sha256", "version"]
    versions = F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.col("text")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))
    ))
    texts = both.select(*keys[:-1], versions.alias("v")).select(*keys[:-1], "v.version", "v.text")
    found = fingerprints(texts, keys).groupBy(*keys[:-1]).agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("other"),
    )
    found = stored(found, "edited_fingerprints")
    following = found.select(F.col("doc_id").alias("next_doc_id"), F.col("own").alias("following"))
    return found.join(following, "next_doc_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hex_fingerprint("own").alias("fingerprint"),
        hex_fingerprint("other").alias("edited_fingerprint"),
        likeness("own", "other").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )
