"""A training corpus from raw documents: five stages, each stored before the next reads it."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.llm import mixing, ngram_join, pieces, secrets, toxicity
from formline.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, by a model learned from the labelled ones."""
    model = toxicity.document_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Rows are told apart by their place in the files that ``docs`` was read from, so
    different texts under one doc_id all stay.
    """
    place = F.xxhash64("_metadata.file_path").bitwiseXOR(F.col("_metadata.row_index"))
    placed = docs.select("*", place.alias("_place"))
    linked = ngram_join.with_components(placed.select(F.col("_place").alias("id"), "text"), words=5, percent=80)
    first = linked.where("id = component").select(F.col("id").alias("_place"))
    return placed.join(first, "_place", "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark."""
    hidden = secrets.without_secrets(docs)
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources: a document once for every epoch that takes it, the one on a cut with its first words."""
    # The document travels in one column, so that none of its own clashes with those of the mix.
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct("*").alias("_document"))
    mixed = mixing.mixed(sized)
    left = F.col("taken") - (F.col("_epoch") - 1) * F.col("size")
    epochs = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    whole = F.col("_document.text")
    words = F.regexp_extract_all(whole, F.lit(f"[{mixing.SPACES}]*[^{mixing.SPACES}]+"), F.lit(0))
    text = F.when(left >= F.col("size"), whole).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), ""))
    taken = mixed.where("taken > 0").withColumn("_epoch", F.explode(epochs)).select("_document.*", text.alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast(docs.schema["n_chars"].dataType)}
    return taken.withColumns(changed).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, ready for training."""
    encoded = pieces.with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "source", "lang", "n_pieces", "piece_ids")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
