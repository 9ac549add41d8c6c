"""The corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm import (
    collocations,
    decontamination,
    main_text,
    merkle_manifest,
    near_duplicates,
    perplexity,
    personal_data,
    piece_tokenizer,
    repeated_passages,
    sharding,
    source_mix,
    toxicity,
    url_trust,
)

#: Shards that the corpus is written to.
SHARDS = 40

#: What is known of hosts and their sections beforehand.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_model(folder: str | None = None) -> bytes:
    """The BPE model that the corpus is encoded with, from `folder` or else the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded texts."""
    return piece_tokenizer.token_digests(read_documents(spark, data_dir), tokenizer_model())


def find_corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and network addresses, card, phone and account numbers in every document."""
    return personal_data.personal_data_digests(read_documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards for training and return every document's shard and slot."""
    return sharding.shard_corpus(read_documents(spark, data_dir), SHARDS)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labelled documents which texts are toxic, and score all documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.score_corpus(read_documents(spark, data_dir), labels)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark one of each group to be kept."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, data_dir))


def remove_corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once in the corpus."""
    return repeated_passages.passage_digests(read_documents(spark, data_dir))


def judge_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and mark the ones that read like prose of their language."""
    return perplexity.judge_quality(read_documents(spark, data_dir))


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages of all documents that are benchmark items, word for word or nearly so."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_items(read_documents(spark, data_dir), items)


def judge_page_urls(pages: DataFrame) -> DataFrame:
    """Judge the URL of every page by URL_RULES and by the links between hosts."""
    return url_trust.judge_urls(pages, URL_RULES)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, without menus, adverts and the like."""
    texts = main_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def verify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a hash manifest of all documents and check a copy with some altered rows against it."""
    return merkle_manifest.verify_documents(read_documents(spark, data_dir))


def find_corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the phrases of each language whose words belong together."""
    return collocations.find_collocations(read_documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents' sources to target weights and return how much of each document the mix takes."""
    return source_mix.mixed_words(read_documents(spark, data_dir), SHARDS)
