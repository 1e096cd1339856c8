"""From raw documents to token ids: filter by quality rules and language, drop
near-duplicates, mix the sources, and encode.

Each stage is written as Parquet and read again by the next, so a run that breaks off keeps
what it has finished, and no stage repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import bpe, language, mixing, quality_rules, simhash
from mercato.llm.corpus import multilingual_ranks
from mercato.sources.storage import fresh_folder
from mercato.sources.tables import table_path


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that break none of the quality rules."""
    return quality_rules.keep_good(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is one of those that the labelled documents have;
    texts without a letter, in any other language, or torn between many, go."""
    return language.keep_languages(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in four bits at most."""
    return simhash.keep_one_of_each_group(docs, shingle=4, bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave documents so that each source has its target share of all words."""
    return mixing.take_copies(mixing.mix(docs)).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    encoded = bpe.encode_texts(docs, bpe.Vocabulary.read(multilingual_ranks()))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", filter_by_rules),
    ("language identification", filter_by_language),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    folder = fresh_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
