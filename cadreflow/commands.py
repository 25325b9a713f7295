"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cadreflow.catalog import BATCH_JOBS, SOURCE_VIEWS, TOPIC_VIEWS, get_job_parameters
from cadreflow.functions.scoring import ScoringMode
from cadreflow.plans.custom_export import (
    choose_statement,
    export_from_database,
    export_statement,
)
from cadreflow.plans.export import due_since_last_load, export_records, out_of_date_in
from cadreflow.plans.topic_care import repartition_topic
from cadreflow.schemas import (
    CURATED_TOPIC,
    INTEGER_AGE_SCHEMA,
    RAW_TOPIC,
    REPORTING_SCHEMA,
    REPORTING_TABLE,
    SOURCE_TABLES,
)
from cadreflow.settings import STRICT_BATCH_SIZE
from cadreflow.sources.database import JDBC_SCHEME, Database, land_tables
from cadreflow.sources.database_table import DatabaseTable
from cadreflow.sources.folders import Folder
from cadreflow.sources.locations import Inputs, open_table
from cadreflow.sources.reporting_table import ReportingTable
from cadreflow.sources.tables import (
    SourceError,
    conform_to_schema,
    read_tables,
    read_stored_table,
)
from cadreflow.sources.topics import open_topic
from cadreflow.sources.workspace import save
from cadreflow.streaming.chain import StreamingPipeline
from cadreflow.streaming.consumer import Consumer
from cadreflow.streaming.curation import ChangeFilter, Curation
from cadreflow.streaming.job import reset_progress
from cadreflow.streaming.redrive import redrive_quarantine
from cadreflow.streaming.strict_consumer import StrictConsumer

EXIT_BAD_INPUT = 2
EXIT_HALTED = 3


def export(spark: SparkSession, args: Namespace) -> None:
    """Publish the training records, or the result of a SQL statement, to a topic."""
    source = Inputs(spark, args.source)
    topic = open_topic(spark, args.topic)
    clock = args.clock or datetime.now()
    statement = choose_statement(args.statement, args.statement_file)
    if statement is not None and args.source.startswith(JDBC_SCHEME):
        database = Database.configured(spark, args.source, "source")
        result = export_from_database(
            database,
            statement,
            topic,
            clock,
            args.page_size,
            args.split_by,
            args.order_by,
        )
    elif statement is not None:
        result = export_statement(
            spark, source, statement, topic, clock, args.page_size
        )
    else:
        scoring_mode = (
            ScoringMode.IGNORE_CASE_AND_PADDING
            if args.loose_marking
            else ScoringMode.EXACT
        )
        tables = read_tables(spark, source, SOURCE_TABLES)
        if args.since_table:
            tables = due_since_last_load(
                tables, open_table(spark, args.since_table).read(), clock
            )
        if args.differing_from:
            tables = out_of_date_in(
                tables, open_table(spark, args.differing_from).read(), scoring_mode
            )
        result = export_records(
            spark, tables, topic, clock, args.page_size, scoring_mode
        )
    for page_number, row_count in result.pages():
        print(f"page {page_number}: {row_count} rows")
    print(result)


def curate(spark: SparkSession, args: Namespace) -> None:
    """Decode the raw topic leniently and publish it to the curated topic."""
    job_cls = ChangeFilter if args.changes_only else Curation
    job_cls(
        raw=open_topic(spark, args.raw_topic),
        curated=open_topic(spark, args.curated_topic),
        dropped=Folder(spark, args.dead_letters) if args.dead_letters else None,
        progress=Folder(spark, args.progress),
        batch_size=args.batch_size,
    ).run(args.follow)


def _open_consumer_resources(spark: SparkSession, args: Namespace) -> dict:
    return {
        "topic": open_topic(spark, args.topic),
        "table": open_table(spark, args.table),
        "progress": Folder(spark, args.progress),
    }


def _get_quarantine_folder(spark: SparkSession, args: Namespace) -> Folder:
    return Folder(spark, args.quarantine or f"{args.progress}/quarantine")


def consume(spark: SparkSession, args: Namespace) -> int | None:
    """Upsert a topic into the reporting table. Pass the raw topic to bypass curation."""
    common_kwargs = _open_consumer_resources(spark, args)
    common_kwargs |= {"create_table": not args.no_create_table, "clock": args.clock}
    if args.stop_on_error:
        strict_consumer = StrictConsumer(
            **common_kwargs, batch_size=args.batch_size or STRICT_BATCH_SIZE
        )
        failure = strict_consumer.run(args.follow)
        print(
            f"halted at offset {failure.msg_offset}: {failure.reasons}"
            if failure
            else "no bad message"
        )
        return EXIT_HALTED if failure else None
    consumer = Consumer(
        **common_kwargs,
        quarantine=_get_quarantine_folder(spark, args),
        batch_size=args.batch_size,
    )
    consumer.run(args.follow)
    print(
        f"{consumer.upserted} rows upserted, {consumer.quarantined} messages quarantined"
    )
    return None


def lag(spark: SparkSession, args: Namespace) -> None:
    """Show a stop-on-error consumer's committed offset and the message blocking it."""
    for name, value in (
        StrictConsumer(**_open_consumer_resources(spark, args)).lag()._asdict().items()
    ):
        print(f"{name}: {value}")


def redrive(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a stopped consumer's quarantined messages, setting invalid fields to null."""
    consumer = Consumer(
        **_open_consumer_resources(spark, args),
        quarantine=_get_quarantine_folder(spark, args),
    )
    print(redrive_quarantine(consumer, args.clock or datetime.now()))


def repartition(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic into a new one with several partitions, keyed by staff id."""
    topics = open_topic(spark, args.topic), open_topic(spark, args.new_topic)
    print(f"{repartition_topic(*topics, args.partitions)} messages copied")


def reset(spark: SparkSession, args: Namespace) -> None:
    """Reset a stopped job to the earliest offset for a backfill."""
    reset_progress(Folder(spark, args.progress))


def load(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: export (if a source is given), curate and consume."""
    pipeline = StreamingPipeline.within(
        Folder(spark, args.work),
        open_table(spark, args.table),
        raw=open_topic(spark, args.raw_topic) if args.raw_topic else None,
        curated=open_topic(spark, args.curated_topic) if args.curated_topic else None,
        clock=args.clock,
        batch_size=args.batch_size,
    )
    if args.source:
        print(
            f"{pipeline.load(Inputs(spark, args.source), args.page_size)} messages sent"
        )
    else:
        pipeline.drain()
    print(f"{pipeline.consumer.upserted} rows upserted")
    if args.follow:
        pipeline.follow(args.follow)


def land(spark: SparkSession, args: Namespace) -> None:
    """Copy source tables from a database to Parquet."""
    database = Database.configured(spark, args.source, "source")
    land_tables(database, Folder(spark, args.output), args.tables)


def create_table(spark: SparkSession, args: Namespace) -> None:
    """Create the reporting table if it does not exist, either empty or copied from a source."""
    schema = INTEGER_AGE_SCHEMA if args.integer_age else REPORTING_SCHEMA
    initial_df = None
    if args.source:
        source_df = read_stored_table(
            spark, Inputs(spark, args.source), REPORTING_TABLE
        )
        initial_df = conform_to_schema(source_df, schema, REPORTING_TABLE)
    open_table(spark, args.table, schema).create(initial_df)


def create_indexes(spark: SparkSession, args: Namespace) -> None:
    """Index a reporting table in a database by year, province code and registration date."""
    table = open_table(spark, args.table)
    if not isinstance(table, DatabaseTable):
        raise SourceError(
            "a table in a folder needs no indexes; compact keeps it arranged"
        )
    print(f"indexes added on: {', '.join(table.create_indexes()) or 'none'}")


def find(spark: SparkSession, args: Namespace) -> None:
    """Query a file-based reporting table by year, province or date, even during a load."""
    filters = {
        name: getattr(args, name)
        for name in ("financialyear", "isocode", "start", "end")
    }
    _save_or_show(ReportingTable(Folder(spark, args.table)).find(**filters), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a reporting table's batches into a snapshot, and list the folders no longer needed."""
    ReportingTable(Folder(spark, args.table)).compact()
    list_obsolete(spark, args)


def list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a reporting table, or the table of a live view, no longer needs."""
    print(*ReportingTable(Folder(spark, args.table)).obsolete_paths(), sep="\n")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live view of a topic or of incoming source rows."""
    if args.view in TOPIC_VIEWS:
        view_cls = TOPIC_VIEWS[args.view]
        input_kwargs = {"topic": open_topic(spark, args.topic)}
    else:
        view_cls = SOURCE_VIEWS[args.view]
        input_kwargs = {"data_dir": args.source}
    view = view_cls(
        **input_kwargs,
        output=Folder(spark, args.output),
        progress=Folder(spark, args.progress),
        batch_size=args.batch_size,
    )
    view.run(args.follow)
    view.read().show()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model or maintenance job."""
    topics = {RAW_TOPIC: args.raw_topic, CURATED_TOPIC: args.curated_topic}
    inputs = Inputs(spark, args.source, **topics, **{REPORTING_TABLE: args.table})
    job = BATCH_JOBS[args.job]
    _save_or_show(
        job(
            spark,
            inputs,
            **{p.name: getattr(args, p.name) for p in get_job_parameters(job)},
        ),
        args,
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.result:
        save(df, Folder(df.sparkSession, args.result))
    else:
        df.show(truncate=60)
