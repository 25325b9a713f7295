"""Tests for the corpus pipeline and full-table jobs on synthetic, sample and empty data."""

import hashlib
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadreflow.llm import corpus, queries
from cadreflow.llm.__main__ import main
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    insert_insults,
    junk,
    prose,
    table,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
RESULT_SCHEMAS = {
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.token_record_audit: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.piece_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256",
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.page_main_text: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.simhash_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean",
}
TABLE_BY_ID_COLUMN = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}

# A document's category is its id modulo 10. Each filter stage removes one of these categories.
TOXIC, JUNK, COPY, LEAK = 1, 2, 5, 6


def write_input_tables(spark, folder, **rows_by_table):
    for name, schema in SCHEMAS.items():
        table(spark, schema, rows_by_table.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng, texts = random.Random(1), []
    benchmark_text = prose(rng, 30)
    for n in range(1000):
        text = prose(rng, rng.randint(20, 150))
        variants = {
            TOXIC: insert_insults(rng, text),
            JUNK: junk(rng, 60),
            LEAK: f"{text} {benchmark_text}",
        }
        texts.append(
            texts[-1].capitalize() if n % 10 == COPY else variants.get(n % 10, text)
        )
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[(n, text, "aa") for n, text in enumerate(texts)],
        labels=[(n, int(n % 10 != JUNK), int(n % 10 == TOXIC)) for n in range(800)],
        benchmark=[(1, benchmark_text)],
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_input_tables(spark, tmp_path_factory.mktemp("empty"))


def test_each_stage_removes_only_its_target_category(spark, planted, work):
    encoded_df = corpus_pipeline.run(spark, planted, work.path)
    categories = set(range(10))
    for name, removed_category in zip(work.names(), [TOXIC, JUNK, COPY, LEAK]):
        categories.remove(removed_category)
        filtered_df = spark.read.parquet((work / name).path)
        assert filtered_df.columns == ["doc_id", "text", "lang"]
        assert collect_sorted_rows(filtered_df, "doc_id") == [
            (n,) for n in range(1000) if n % 10 in categories
        ]
    decoded_df = encoded_df.filter("lossless").select(
        "doc_id", corpus.load_piece_tokenizer(spark).decode()
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        filtered_df, "doc_id", "text"
    )

    # All stage outputs already exist, so a rerun needs neither labels nor the benchmark.
    resumed_df = corpus_pipeline.run(
        spark, {"documents": make_documents(spark, [])}, work.path
    )
    assert resumed_df.count() == filtered_df.count()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, planted, work, name, stage
):
    rows = [(doc_id, text, None) for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1)]
    rows.append((2, prose(random.Random(5), 80), "aa"))
    docs = add_conflicting_columns(table(spark, SCHEMAS["documents"], rows))
    stage(spark, docs, planted).write.parquet(work.path)
    result_df = spark.read.parquet(work.path)
    assert result_df.filter("doc_id = 2 AND pieces = 'extra'").count() == 1
    if name == "sentencepiece":
        assert result_df.filter("n_tokens >= 2").count() == len(rows)
    else:
        assert result_df.columns == docs.columns and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(docs))


def test_pipeline_handles_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).count() == 0


@pytest.mark.parametrize("job", RESULT_SCHEMAS, ids=lambda job: job.__name__)
def test_each_job_returns_one_row_per_input_row(spark, sample_dir, empty, job):
    result_df = job(spark, sample_dir)
    id_column = result_df.columns[0]
    assert result_df.schema.simpleString().startswith(f"struct<{RESULT_SCHEMAS[job]}")
    input_df = spark.read.parquet(
        f"{sample_dir}/{TABLE_BY_ID_COLUMN[id_column]}.parquet"
    )
    assert [row[:1] for row in collect_sorted_rows(result_df)] == collect_sorted_rows(
        input_df, id_column
    )
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, planted, job):
    tables = {name: spark.read.parquet(f"{planted}/{name}.parquet") for name in SCHEMAS}
    baseline_rows = collect_sorted_rows(job(spark, tables))
    is_held_out = F.col("doc_id").isin([row[0] for row in baseline_rows if row[1]])
    flipped_labels = {
        n: F.when(is_held_out, 1 - F.col(n)).otherwise(F.col(n))
        for n in ("quality", "toxic")
    }
    rescored_rows = collect_sorted_rows(
        job(spark, tables | {"labels": tables["labels"].withColumns(flipped_labels)})
    )
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in baseline_rows]
    )


@pytest.mark.parametrize(
    ("job", "truth", "right", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels", "predicted = quality", 0.95),
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_accuracy_on_held_out_sample_documents(
    spark, sample_dir, job, truth, right, accuracy
):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/{truth}.parquet")
    evaluation_df = (
        job(spark, sample_dir).filter("held_out").join(ground_truth_df, "doc_id")
    )
    assert evaluation_df.selectExpr(f"avg(int({right}))").first()[0] >= accuracy


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT 0L AS doc_id, string(X'6120FF') AS text")
    sanitized_df = make_documents(spark, ["a \N{REPLACEMENT CHARACTER}"])
    actual_df, expected_df = (
        queries.piece_round_trip(spark, {"documents": docs})
        for docs in (invalid_df, sanitized_df)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_digests_of_known_documents(spark):
    source = {"documents": make_documents(spark, [None, "a b"])}
    assert collect_sorted_rows(queries.token_record_audit(spark, source)) == [
        (0, 0, 1, zlib.crc32(struct.pack("<I", 2))),
        (1, 1, 3, zlib.crc32(struct.pack("<3I", 64, 275, 2))),
    ]
    contents = [
        struct.pack("<2I", 1, 2),
        b"",
        struct.pack("<4I", 1, 264, 287, 2),
        b"a b",
    ]
    digests = [hashlib.sha256(content).hexdigest() for content in contents]
    round_trip_rows = collect_sorted_rows(queries.piece_round_trip(spark, source))
    assert round_trip_rows == [(0, 2, *digests[:2]), (1, 4, *digests[2:])]
    assert collect_sorted_rows(queries.simhash_duplicates(spark, source))[0] == (
        0,
        "0" * 16,
        0,
    )


def test_cli_writes_job_output(spark, planted, work):
    main(["benchmark_leaks", planted, work.path])
    contaminated_df = spark.read.parquet(work.path).filter("contaminated")
    assert collect_sorted_rows(contaminated_df, "doc_id") == [
        (n,) for n in range(LEAK, 1000, 10)
    ]
