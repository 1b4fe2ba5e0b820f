"""From raw documents to token files of a clean, mixed training corpus.

Each stage takes the session, the documents that the stage before kept and the
folder of tables. All but the last return documents with their columns
unchanged; the last writes token files and returns one row per document in
them. ``run`` writes every stage's result to the shared folder and reads it
back, so a stage that fails can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlytics.llm import decontamination, jobs, mixing, simhash, toxicity
from cartlytics.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = jobs.table(spark, sf_dir, "labels").where(~jobs.held_out())
    return toxicity.fit_toxicity(docs, labels).drop_toxic(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with SimHash fingerprints close to each other."""
    jobs.use_checkpoints(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes to its share of words."""
    jobs.use_checkpoints(spark)
    return mixing.repeat_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and what they hold of each."""
    jobs.use_checkpoints(spark)
    return jobs.token_digests(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
