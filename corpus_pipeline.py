"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder), where `folder` holds the labels that models are
learnt from, and returns a DataFrame. `run` writes every stage's result to the cluster's
shared folder and reads it back, so a failure costs at most one stage.

Documents need doc_id, text and source; all other columns pass through every stage, whatever
their names. Null and empty texts are documents without words: they stay until the mix, which
takes none of them. Rows without doc_id go in the second stage. Rows that share a doc_id count as
one document to compare and stay together. No documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import encode_documents, read_ranks
from tillroll.llm.common import staged
from tillroll.llm.mixing import WORD_COUNT, mix_sources
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.passages import drop_repeated_passages
from tillroll.llm.toxicity import fit_toxicity, score_toxicity, training_labels


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and a struct `row` of all columns but text, which no operator looks into."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def _unpacked(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The packed `columns` again, with the `changed` ones in place of the old."""
    return rows.select(*(changed[c].alias(c) if c in changed else
                         F.col("text" if c == "text" else f"row.`{c}`") for c in columns))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity under one half."""
    labels = training_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(_packed(docs), fit_toxicity(docs.select("doc_id", "text"), labels))
    return _unpacked(scored.where("toxicity < 0.5"), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least doc_id of each group of near-duplicates."""
    kept = near_duplicate_groups(docs, percent=80).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier document has; n_chars follows the text."""
    return _unpacked(drop_repeated_passages(_packed(docs)), docs.columns,
                     n_chars=F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: one row per copy."""
    sized = staged(docs.select("doc_id", "source", F.expr(WORD_COUNT).alias("n_words")), "sizes")
    copies = (mix_sources(sized, F.col("n_words"), F.array("source")).groupBy("doc_id")
              .agg(F.max("copies").cast("int").alias("copies")).where("copies > 0"))
    once_per_copy = copies.select("doc_id", F.explode(F.expr("sequence(1, copies)"))).select("doc_id")
    return docs.join(once_per_copy, "doc_id").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with `token_ids` in place of their text; a column of that name is replaced."""
    return encode_documents(docs, read_ranks())


STAGES = [("toxicity", without_toxic), ("near duplicates", one_of_each),
          ("repeated passages", without_repeats), ("source mix", mixed), ("token ids", tokenized)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
