"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it left, as (spark, docs,
folder of all tables), and its result is written before the next one reads it.
All stages but the last return the columns they were given.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm.ngram_join import similar_texts
from roomflow.llm.packing import pack_texts
from roomflow.llm.private_data import masked
from roomflow.llm.storage import stored
from roomflow.llm.toxicity import ToxicityModel, score_texts
from roomflow.llm.words import read_table

#: Ids of copies that are sent to every task, about 100 MB, so that no text has to move; more are joined by a shuffle.
MOST_SENT = 4_000_000


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Reject documents that are more likely toxic than not, judged by a model of the labelled ones.

    Without both toxic and clean labelled documents there is nothing to judge by, and all stay.
    """
    model = ToxicityModel.learn(docs, read_table(spark, base, "labels"), "doc_id", "text", "toxic")
    if not model.both_kinds:
        return docs
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    return score_texts(docs, model, "text", score).where(F.col(score) < 0.5).drop(score)


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of exact and near copies: the one with the lowest id, or any if none has an id."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    row = "row"
    while row in docs.columns:
        row += "_"
    # Ids that are missing or repeat cannot tell rows apart; then a copy with numbered rows is made.
    numbered = docs.withColumn(row, F.col("doc_id")) if rows == ids else stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_texts(numbered, row, "text").select(F.col(row).alias("member"), F.col("component_id").alias("group"))
    groups = stored(groups.join(numbered.select(F.col(row).alias("member"), F.col("doc_id").alias("id")), "member"), "document-groups")
    shared = groups.where("member != group").select("group").distinct()
    best = groups.join(shared, "group").groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "member")).alias("best"))
    copies = stored(groups.join(best, "group").where("member != best.member").select(F.col("member").alias(row)), "document-copies")
    if copies.count() <= MOST_SENT:
        copies = F.broadcast(copies)
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask personal data in all texts and bring their lengths up to date; null texts stay null."""
    changed = docs.withColumn("text", masked(F.col("text")))
    return changed.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else changed


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens, similar ones next to each other."""
    return pack_texts(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("private_data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
