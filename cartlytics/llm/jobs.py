"""The operators of this subpackage applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and returns one row per document (or page).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartlytics.llm import (decontamination, embedding_dedup, exact_dedup, licences, mixing, simhash, source_terms,
                            substring_dedup, token_counts, token_files, toxicity, url_filters)
from cartlytics.llm.storage import file_uri
from cartlytics.session import new_run_folder, shared_folder

#: Ends each document's token ids.
END_ID = 2


def use_checkpoints(spark: SparkSession) -> None:
    """Give the session a checkpoint folder if it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_checkpoints(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out():
    """Rows that no model learns from: a third of all ids, by CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model of the labelled ones that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = toxicity.fit_toxicity(docs, labels.where(~held_out())).score(docs)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted"))


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The id that stays for every document's exact text, and how many share it."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rules and by the cascade of blocked hosts."""
    pages = table(spark, folder, "pages")
    hosts = url_filters.url_parts(pages).select("host").where(url_filters.listed_hosts())
    return url_filters.judge_urls(pages, hosts)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document that is one, and licence notices on lines of their own."""
    return licences.scan_licences(table(spark, folder, "documents"), licences.known_licences(spark))


def document_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that every document holds, with up to a few errors."""
    return decontamination.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document so that sources reach their targets."""
    return mixing.mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_piece_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document, by a byte-level vocabulary file."""
    pieces = token_counts.vocabulary_pieces(_tokenizer_file(vocabulary, "byte_bpe_50k.json"))
    return token_counts.count_pieces(table(spark, folder, "documents"), pieces)


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as files of token ids and reads every document back from them."""
    return token_digests(spark, table(spark, folder, "documents"), tokenizer)


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    text = _tokenizer_file(tokenizer, "word_bpe_49k.json")
    out = file_uri(spark, new_run_folder(spark, "token-files"))
    return token_files.read_token_digests(token_files.write_token_files(docs, text, END_ID, out))


def _tokenizer_file(path: str | None, name: str) -> str:
    """The tokenizer file at the path, or else the named one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document keeps once passages of earlier documents are removed."""
    kept = substring_dedup.remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's terms lie from those of the other sources of its language, and its typical terms."""
    return source_terms.source_divergence(table(spark, folder, "documents"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"))
