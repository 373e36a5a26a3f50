"""Cleans a document table for training: toxic documents go, one of each group of near
copies stays, passages that repeat across the corpus are removed, and the rest is
packed into sequences. Every stage reads what the one before it wrote."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.llm.common import documents, in_bitmap, slot_bitmap, stored
from housegap.llm.repeated_passages import without_repeats
from housegap.llm.sequence_packing import pack_documents
from housegap.llm.simhash_groups import fingerprint, simhash_groups
from housegap.llm.toxicity import REJECT_FROM, held_out, toxicity_score
from housegap.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    return docs.filter(toxicity_score(docs, labels) < REJECT_FROM)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, once if its row is repeated."""
    own = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = stored(simhash_groups(docs.select("doc_id", "text")).groupBy(F.col("doc_id").alias("id"))
                 .agg(F.max(own).alias("kept"), F.count("*").alias("seen")), "near-copies")
    # Most documents stay. Only those that share a slot with one that goes are joined, so few texts are shuffled.
    gone = ids.filter("NOT kept").select("id")
    suspect = in_bitmap(docs["doc_id"], slot_bitmap(gone))
    left = docs.filter(~suspect).unionByName(docs.filter(suspect).join(gone, docs["doc_id"].eqNullSafe(gone["id"]), "left_anti"))
    several = ids.filter("kept AND seen > 1").select("id")
    if several.isEmpty():
        return left
    repeated = in_bitmap(left["doc_id"], slot_bitmap(several))
    once = left.filter(repeated).select(left["doc_id"], fingerprint(left["text"]).alias("print"), F.struct(*left.columns).alias("row"))
    return left.filter(~repeated).unionByName(once.dropDuplicates(["doc_id", "print"]).select("row.*"))


def _whole_characters(texts: pd.Series) -> pd.Series:
    return texts.map(lambda data: None if data is None else bytes(data).decode("utf-8", "ignore"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; a cut character leaves no trace."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = without_repeats(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others")))
    whole = F.try_validate_utf8(F.col("kept").cast("string"))
    mended = F.pandas_udf(_whole_characters, "string")(F.when(whole.isNull(), F.col("kept")))
    text = F.when(F.col("n_removed") > 0, F.coalesce(whole, mended)).otherwise(F.col("text"))
    held = {c: F.col(f"others.`{c}`") for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in held:
        held["n_chars"] = F.char_length("text").cast("long")
    return cut.withColumn("text", text).select(*[held[c].alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
