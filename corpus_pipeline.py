"""Prepare documents for language-model training, stage by stage.

Each stage takes all documents that the one before has left and returns those it keeps, with the
columns of `documents`; the last returns their token ids. `run` writes each stage's result to the
shared folder and reads it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm import decontamination, jobs, near_duplicates, personal_data, piece_tokenizer, toxicity
from lakehold.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit_toxicity(docs, labels.where(~toxicity.is_held_out())).without_toxic(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters again."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return personal_data.redact_personal_data(docs).withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents; returns `doc_id`, `ids` and the text that they decode to."""
    return piece_tokenizer.encode_and_decode(docs, jobs.tokenizer_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    path = new_run_dir(spark, "corpus")
    docs = jobs.read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
