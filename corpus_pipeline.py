"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage takes the Spark session, the previous stage's output, and the corpus folder containing
the labels and benchmark tables. Every stage but the last only filters rows and preserves all input
columns, including extra columns of any name. All stages process texts without truncation, treat
null text as an empty string, and return an empty result for empty input.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.llm import corpus
from cadreflow.llm.decontamination import drop_contaminated
from cadreflow.llm.simhash import drop_near_duplicates
from cadreflow.llm.tasks import sanitize_text, make_unique_column_name
from cadreflow.sources.folders import Folder
from cadreflow.sources.tables import Source, read_stored_table
from cadreflow.sources.workspace import create_scratch_folder

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Drop documents classified as toxic. Duplicate rows are kept or dropped together."""
    return docs.filter(
        corpus.train_toxicity_model(spark, sf_dir).score("text")
        < corpus.TOXICITY_THRESHOLD
    )


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents classified as low quality. Duplicate rows are kept or dropped together."""
    return docs.filter(
        corpus.train_quality_model(spark, sf_dir).score("text")
        >= corpus.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents containing a benchmark passage. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_stored_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Replace each row's text with its token ``ids``, their byte ``offsets`` and ``n_tokens``.

    ``lossless`` indicates whether the ids decode to exactly the input text. Existing columns with
    these names are overwritten.
    """
    temp_column = make_unique_column_name(docs, "pieces")
    encoded_df = docs.withColumn(
        temp_column, corpus.load_piece_tokenizer(spark).encode("text", decoded=True)
    )
    pieces = F.col(temp_column)
    columns = {
        "n_tokens": F.size(pieces["ids"]).cast("long"),
        "ids": pieces["ids"],
        "offsets": pieces["offsets"],
        "lossless": pieces["decoded"] == sanitize_text("text"),
    }
    return encoded_df.withColumns(columns).drop(temp_column, "text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: Source, output: str | None = None) -> DataFrame:
    """Run `STAGES` on ``documents``, writing each result as Parquet for the next stage to read.

    Results are written to `output`, or kept in the shared scratch folder until the application
    ends. Each write is atomic, so an interrupted run resumes when given the same `output`.
    """
    output_folder = Folder(spark, output) if output else create_scratch_folder(spark)
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        stage_folder = output_folder / f"{stage_number}-{name}"
        if not stage_folder.exists():
            log.info(
                "%s: %d rows",
                name,
                output_folder.publish(stage_folder.name, stage(spark, docs, sf_dir)),
            )
        docs = spark.read.parquet(stage_folder.path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    encoded_df = run(builder.getOrCreate(), args.corpus, args.output)
    document_count, token_count = encoded_df.agg(
        F.count("*"), F.sum("n_tokens")
    ).first()
    print(f"{document_count} documents, {token_count or 0} tokens")


if __name__ == "__main__":
    main()
