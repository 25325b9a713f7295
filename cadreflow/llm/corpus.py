"""Corpus table readers, and the models and settings shared by corpus jobs.

A corpus folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding,
label), each stored as ``NAME.parquet``. A job requires only the tables it reads.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from cadreflow.llm.quality import QualityModel, fit_quality
from cadreflow.llm.sentence_pieces import PieceTokenizer
from cadreflow.llm.toxicity import ToxicityModel, fit_toxicity
from cadreflow.llm.training import in_fold
from cadreflow.operators.sizing import repartition_if_small
from cadreflow.sources.tables import Source, read_stored_table

# Minimum scores for classifying a text as toxic or as high quality.
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

_ID_COLUMNS = {"documents": "doc_id", "pages": "page_id"}


def read_corpus_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read documents or pages, repartitioning a small table that has fewer files than cores."""
    df = read_stored_table(spark, source, name)
    repartitioned_df = repartition_if_small(df, _ID_COLUMNS[name])
    if (
        repartitioned_df is df
        or len(df.inputFiles()) >= spark.sparkContext.defaultParallelism
    ):
        return df
    return repartitioned_df


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of `name` in `folder` (default ``$TOKENIZER_DIR``). No scheme means local."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return (
        f"{folder}/{name}"
        if ":/" in folder
        else f"file://{Path(folder, name).resolve()}"
    )


def load_piece_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> PieceTokenizer:
    """Load the SentencePiece model used to encode the corpus."""
    return PieceTokenizer.load(
        spark, resolve_tokenizer_path("piece_bpe_32k.model", folder)
    )


def is_toxicity_holdout() -> Column:
    """Return a predicate for documents held out to evaluate the toxicity model."""
    return in_fold("doc_id", folds=5, fold=0)


def is_quality_language_holdout() -> Column:
    """Return a predicate for documents held out from quality and language model training."""
    return in_fold("doc_id", folds=4, fold=2)


def train_toxicity_model(spark: SparkSession, source: Source) -> ToxicityModel:
    """Train a model of ``labels.toxic`` on the labelled documents outside the holdout set."""
    labels = read_stored_table(spark, source, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity(read_stored_table(spark, source, "documents"), labels)


def train_quality_model(spark: SparkSession, source: Source) -> QualityModel:
    """Train a model of ``labels.quality`` on the labelled documents outside the holdout set."""
    labels = read_stored_table(spark, source, "labels").filter(
        ~is_quality_language_holdout()
    )
    return fit_quality(read_stored_table(spark, source, "documents"), labels)
