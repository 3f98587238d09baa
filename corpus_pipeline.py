"""From raw documents to packed training sequences, in stages that each read what the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; the caller writes it as Parquet and passes
it on. All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import jaccard, packing, quality, toxicity
from rivulet.llm.encoding import default_tokenizer
from rivulet.llm.storage import documents, stored
from rivulet.llm.training import labelled_texts

SEQUENCE_TOKENS = 2048


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def _row_and_text(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, so that a score cannot replace a column of its own."""
    return docs.select(F.struct("*").alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity classifier does not reject."""
    model = toxicity.train_toxicity(labelled_texts(docs, _labels(spark, data_dir), "toxic", F.max))
    return toxicity.score_toxicity(_row_and_text(docs), model).where("predicted = 0").select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    model = quality.train_quality(labelled_texts(docs, _labels(spark, data_dir), "quality", F.min))
    return quality.score_quality(_row_and_text(docs), model).where("predicted = 1").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group that shares 80 % of its 5-word shingles."""
    groups = jaccard.similar_groups(docs, words=5, percent=80)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every remaining document in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(docs, default_tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=50256)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, data_dir)
