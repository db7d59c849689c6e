"""The corpus operators applied to the whole tables of a data folder, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from statforge.llm import (
    byte_pairs,
    decontamination,
    main_text,
    near_duplicates,
    nearest_vectors,
    personal_data,
    pseudo_likelihood,
    repeated_passages,
    sharding,
    token_files,
    toxicity,
)
from statforge.llm.tables import read
from statforge.session import configure, new_work_dir

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and which items."""
    configure(spark)
    return decontamination.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how toxic it is, learned from three quarters of the labels."""
    configure(spark)
    return toxicity.toxicity_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where it holds personal data."""
    configure(spark)
    return personal_data.personal_data_report(read(spark, folder, "documents"))


def near_duplicates_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near duplicates it belongs to."""
    configure(spark)
    return near_duplicates.near_duplicate_report(read(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of tokens and digests of its token ids and of what they decode to."""
    configure(spark)
    return byte_pairs.byte_pair_report(read(spark, folder, "documents"), tokenizer_file())


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely its words are to a model trained on all documents."""
    configure(spark)
    return pseudo_likelihood.train_and_score(read(spark, folder, "documents"))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token-id files of all documents, read back: where each document's ids start, how many there are, and their checksum."""
    configure(spark)
    path = new_work_dir(spark, "token-files") + "/ids"
    token_files.write_token_files(read(spark, folder, "documents"), tokenizer_file(), path)
    return token_files.read_token_files(spark, path)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, the text of its article."""
    configure(spark)
    return main_text.page_texts(read(spark, folder, "pages"))


def repeated_passages_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage of fifty words or more with another one, and where."""
    configure(spark)
    return repeated_passages.repeated_passages(read(spark, folder, "documents"))


def nearest_vectors_of_sampled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every row whose id is divisible by 100, among all rows."""
    configure(spark)
    return nearest_vectors.nearest_rows(read(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, near equal in size and with equal texts together."""
    configure(spark)
    return sharding.shard_report(read(spark, folder, "documents"))
