"""The operators of this package applied to whole corpus tables.

Each function takes the session and the folder that holds the tables, reads all rows and
returns a row for each of them, with digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import bpe, class_model, embedding_dedup, language, mixing, quality_model, quality_rules, sharding, simhash
from mercato.sources.storage import fresh_folder
from mercato.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select(*columns)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of each document; groups join texts
    whose fingerprints differ in four bits at most."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir, "doc_id", "text"), shingle=4, bits=4)
    each_row = groups.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each_row.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document. Sources weigh 1, 2
    and 3 in turn and none is repeated more than three times."""
    mixed = mixing.mix(_documents(spark, data_dir, "doc_id", "text", "source"), cycle=(1, 2, 3), most=3.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and their verdict for each document."""
    judged = quality_rules.judge(_documents(spark, data_dir, "doc_id", "text"))
    base = F.arrays_overlap("failed", F.array(F.lit("enough_words"), F.lit("little_repetition")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "failed")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near-duplicates of each embedding, at a cosine of 0.9 or more."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return embedding_dedup.linked_vectors(vectors, cosine=0.9)


def _remainder(doc_id: str, by: int):
    """Deals documents to folds: the CRC-32 of the id's digits, modulo ``by``."""
    return F.crc32(F.col(doc_id).cast("string")) % by


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learnt from four fifths of the labelled ones."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    model = quality_model.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of the tokens of each document, and the digest of what they decode
    to. The rank file lies in ``tokenizer_dir`` (by default what TOKENIZER_DIR names)."""
    vocabulary = bpe.Vocabulary.read(multilingual_ranks(tokenizer_dir))
    return bpe.round_trip(_documents(spark, data_dir, "doc_id", "text"), vocabulary)


def multilingual_ranks(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shards even in bytes, tokens and rows, and return where
    each lies, as read back from them."""
    folder = fresh_folder(spark, "shards")
    tokens = bpe.count_tokens(F.col("text"), bpe.Vocabulary.read(multilingual_ranks()))
    docs = _documents(spark, data_dir, "doc_id", "text")
    sharding.write_shards(docs, folder, shards=16, tokens=tokens)
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, folder, docs.schema).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is by a class-based language model and by word counts alone,
    both learnt from six sevenths of the documents."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    held_out = F.coalesce(_remainder("doc_id", 7) == 2, F.lit(False))
    model = class_model.fit(docs.where(~held_out))
    return class_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"), F.col("log10_probability").alias("score"), "perplexity")
