"""Queries that apply each operator to a full corpus table, returning one row per input row."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cadreflow.llm import corpus
from cadreflow.llm.corpus import read_corpus_table
from cadreflow.llm.decontamination import with_contamination_spans
from cadreflow.llm.embedding_dedup import embedding_groups
from cadreflow.llm.language import fit_languages
from cadreflow.llm.simhash import simhash_groups
from cadreflow.llm.site_templates import extract_main_text
from cadreflow.llm.tasks import map_arrays
from cadreflow.llm.token_records import write_token_records
from cadreflow.sources.tables import Source, read_stored_table
from cadreflow.sources.workspace import create_scratch_folder

_DIGESTS_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
)


def embedding_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Group same-label vectors that are connected by a cosine similarity of at least 0.93."""
    return embedding_groups(
        read_stored_table(spark, source, "embeddings"), within="label"
    )


def token_record_audit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as token records, read them back, and return each offset and CRC-32.

    If no `output` folder is given, the files are removed when the application ends.
    """
    records = write_token_records(
        read_stored_table(spark, source, "documents"),
        output or create_scratch_folder(spark).path,
        corpus.resolve_tokenizer_path("byte_bpe_50k.json", tokenizers),
        end_id=2,
    )
    records_df = records.read(packed=True)
    return records_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(
    spark: SparkSession, source: Source, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparing runs."""
    pieces = corpus.load_piece_tokenizer(spark, tokenizers).encode("text", decoded=True)
    # Spark runs chained UDFs in one Python worker, so the pieces are never serialized to the JVM.
    digests = map_arrays(pieces, _compute_piece_digests, from_arrow_type(_DIGESTS_TYPE))
    docs = read_corpus_table(spark, source, "documents")
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def _compute_piece_digests(pieces: pa.StructArray) -> Iterator[pa.Array]:
    id_arrays = (ids.values.to_numpy().astype("<u4") for ids in pieces.field("ids"))
    texts = pieces.field("decoded").cast(pa.binary()).to_pylist()
    rows = [
        (len(ids), sha256(ids).hexdigest(), sha256(text).hexdigest())
        for ids, text in zip(id_arrays, texts)
    ]
    yield pa.array(rows, _DIGESTS_TYPE)


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's probability of being toxic, its prediction and a holdout flag."""
    score = corpus.train_toxicity_model(spark, source).score("text")
    docs = read_corpus_table(spark, source, "documents")
    return _predict_holdout(
        docs, corpus.is_toxicity_holdout(), score, corpus.TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's probability of good quality, its prediction and a holdout flag."""
    score = corpus.train_quality_model(spark, source).score("text")
    docs = read_corpus_table(spark, source, "documents")
    return _predict_holdout(
        docs, corpus.is_quality_language_holdout(), score, corpus.QUALITY_THRESHOLD
    )


def _predict_holdout(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's main language, its share as ``score``, and the full language mix."""
    docs = read_corpus_table(spark, source, "documents")
    is_holdout = corpus.is_quality_language_holdout()
    detected = fit_languages(docs.where(~is_holdout)).identify("text")
    return docs.select(
        "doc_id", is_holdout.alias("held_out"), detected.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.share AS score",
        "found.mixture",
    )


def page_main_text(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, source, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_blocks"
    )


def simhash_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 2)."""
    groups = simhash_groups(read_corpus_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents ``contaminated`` by the benchmark, with the matching items and spans."""
    docs = read_corpus_table(spark, source, "documents")
    return with_contamination_spans(
        docs, read_stored_table(spark, source, "benchmark")
    ).selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )
