"""Text and DataFrame helpers for corpus tests. All words, insults and corruptions are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi ra tu ne si po va du ke mo".split(),
    "bb": "schö ung ber keit zw ach pf lich ge üß wer ft".split(),
    "cc": "да ло ми жи ще ну ры во па че ку ст".split(),
}
INSULTS = ("grobnax", "vexwort", "snurfle")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "  Lead and  TRAIL  \n\n it's 1234 ",
    "nul\x00 and no\xa0break \N{IDEOGRAPHIC SPACE} é É İ ß 😀 𓀀 ▁ ﬁ <s> <|endoftext|> end",
    "12345 !?",
    "y" * 70_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    """score Text_Hash id_hash id node key label leaks pieces ids host path rule verdict
    content extract templates page_key text_digest tie origin component_id""".split()
)


def prose(dice: random.Random, words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words in the given language."""
    random_words = [
        "".join(dice.choices(SYLLABLES[language], k=dice.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(random_words))


def insert_insults(dice: random.Random, text: str) -> str:
    words = text.split()
    words.insert(dice.randint(0, len(words)), dice.choice(INSULTS))
    return " ".join(words)


def junk(dice: random.Random, words: int) -> str:
    text = prose(dice, words)
    all_caps = text.upper().replace(" ", "!! ")
    repeated_word = f"{text.split()[0]} " * words
    return dice.choice([all_caps, repeated_word, text.replace(" ", " | ")])


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns or require quoting."""
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, "a.b") if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def find_component_min_ids(ids, edges) -> dict:
    """Map each ID to the minimum ID in its connected component, using label propagation."""
    min_ids, edges = {node: node for node in ids}, list(edges)
    while unconverged_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in unconverged_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
