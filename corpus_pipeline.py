"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes it as Parquet and gives what it reads back to the next one. The first
four stages return the columns of ``documents``; the last returns pieces of
packed sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from carbonlens.llm import jobs
from carbonlens.llm.language_id import UNKNOWN, fit_network, identify_language
from carbonlens.llm.minhash_dedup import near_duplicates
from carbonlens.llm.mixing import mix_sources
from carbonlens.llm.packing import pack
from carbonlens.llm.quality_rules import apply_quality_rules
from carbonlens.llm.tokens import tokenizer_path
from carbonlens.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones have: other languages, letter noise, texts without letters.

    If no document has a language, none can be learned, and every text with a letter stays.
    """
    network = fit_network(docs, rejects=True)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_language(docs, network).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return apply_quality_rules(docs, jobs.trusted_documents(spark, data_dir)).where("kept").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, also where a row is repeated.

    Documents are told apart by id and text, so different documents that share
    an id, or have none, are judged each by its own text. A group keeps its
    smallest id. The texts are shuffled once, for the join and the repeats.
    """
    # Every field can be null, as in what is read back; otherwise a cast of the key would cost a second shuffle.
    unnamed, content = F.when(F.isnull("doc_id"), True), F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    row = docs.withColumn("_row", F.struct(unnamed.alias("unnamed"), "doc_id", content.alias("content")))
    kept = near_duplicates(row, "_row").where("kept").select("_row")
    return row.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents as the mix decides.

    The mix ends each source's supply inside a document. That document is
    taken or left whole, whichever comes nearer to the source's target.
    """
    passes = F.round(F.col("taken") / F.col("size")).cast("int")
    mixed = mix_sources(docs, F.array("source")).where("taken > 0")
    return mixed.withColumn("pass", F.explode(F.array_repeat(F.lit(1), passes))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token sequences of fixed length."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"), jobs.END_ID, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = jobs.read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
