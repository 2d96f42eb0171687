"""Each corpus operator applied to the tables of a data folder.

Every job is a function of (spark, data_dir) that reads whole tables and
returns its full result, one row per document, page, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from carbonlens.llm.html_text import extract_text, fit_field
from carbonlens.llm.language_id import fit_network, identify_language
from carbonlens.llm.minhash_dedup import near_duplicates
from carbonlens.llm.mixing import mix_sources
from carbonlens.llm.packing import pack
from carbonlens.llm.quality_classifier import fit_classifier, score_quality
from carbonlens.llm.quality_rules import apply_quality_rules
from carbonlens.llm.repeated_spans import without_repeats
from carbonlens.llm.shared import fold, read_table, sampled_per_class
from carbonlens.llm.token_alignment import align_tokens
from carbonlens.llm.token_counts import count_tokens
from carbonlens.llm.tokens import tokenizer_path
from carbonlens.llm.url_filter import judge_urls
from carbonlens.llm.vector_dedup import near_vectors
from carbonlens.session import checkpoint_root, run_id

TRUSTED_DOCUMENTS = 50_000   # at most about so many ids are broadcast
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS, END_ID = 4096, 2
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of a bounded sample of the documents labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 and doc_id is not null")
    return sampled_per_class(good, "quality", "doc_id", TRUSTED_DOCUMENTS).select("doc_id")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out of the training."""
    documents, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 5) == 0
    model = fit_classifier(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of the training."""
    documents, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    network = fit_network(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), F.array("source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token context.

    The counts of this run go to a cache of its own; a production job names a
    lasting folder, so that later runs encode new texts only.
    """
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                          f"{checkpoint_root(spark)}/token-counts-{run_id()}")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("content")


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding with a cosine of 0.9 or more to another."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), fit_field())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"), trusted_documents(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses because an earlier one holds the same 50 words, and a digest of the rest."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
