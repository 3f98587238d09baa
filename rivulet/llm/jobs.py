"""The operators of this package applied to whole stored tables; each job takes ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<name>.parquet``: documents, labels, pages and embeddings. Tokenizer files
come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, collocations, embeddings, fingerprints, infill, jaccard, known_texts, licenses, packing
from rivulet.llm import quality, records, toxicity, urls
from rivulet.llm.encoding import default_tokenizer
from rivulet.llm.storage import documents, stored
from rivulet.llm.training import labelled_texts

URL_RULES = [
    urls.UrlRule("allow", "org"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
]
SEQUENCE_TOKENS = 2048


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels without the fold kept for measuring."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~toxicity.in_held_out_fold())


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    coded = bpe.encode_texts(documents(spark, data_dir), default_tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rules and, where none fits, by the URL model."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    judged = urls.judge_urls(pages, URL_RULES, urls.train_url_model(urls.example_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and report what the files hold."""
    docs = documents(spark, data_dir)
    index = records.write_records(docs, records.record_folder(docs), default_tokenizer("byte_bpe_50k.json"), end_id=2)
    read = stored(records.read_records(index).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "read_records")
    return records.with_start(read, read).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, data_dir), default_tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; labels of the held-out fold are not used."""
    docs = documents(spark, data_dir)
    model = toxicity.train_toxicity(labelled_texts(docs, _training_labels(spark, data_dir), "toxic", F.max))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", toxicity.in_held_out_fold().alias("held_out"), "score", "predicted")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license statements in every document."""
    return licenses.license_scan(documents(spark, data_dir).select("doc_id", "text")).drop("text")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors of one label whose cosine is at least 0.98."""
    return embeddings.near_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), least=0.98)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; labels of the held-out fold are not used."""
    docs = documents(spark, data_dir)
    model = quality.train_quality(labelled_texts(docs, _training_labels(spark, data_dir), "quality", F.min))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", toxicity.in_held_out_fold().alias("held_out"), "score", "predicted")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare them and the next document."""
    return fingerprints.compare_edited(documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their 4-word shingles."""
    return jaccard.similar_groups(documents(spark, data_dir), words=4, percent=85)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, among those that occur 100 times."""
    return collocations.collocations(collocations.frequent_phrases(documents(spark, data_dir), at_least=100), top=2000)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of equal text; those up to the middle doc_id are the history that the others are looked up in."""
    digests = known_texts.text_digests(documents(spark, data_dir))
    (middle,) = digests.agg(F.percentile_approx("id", 0.5)).first()
    earlier = F.coalesce(F.col("id") <= F.lit(middle), F.lit(False))
    groups = known_texts.exact_groups(digests.where(~earlier), digests.where(earlier))
    return groups.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle example; digests of the example and of the text rebuilt from it."""
    framed = stored(infill.frame_texts(documents(spark, data_dir)), "framed_texts")
    return infill.with_digests(infill.fill_in_middle(framed))
