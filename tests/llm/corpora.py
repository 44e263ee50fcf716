"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millwatch.plans.dataset import table_path
from tests.frames import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

# Names the operators use for output or intermediate columns.
CLASHING_COLUMNS = """
    row hash content verdict keep_id kept id_hash rank count node size digest component component_id
    label family withheld computed toxicity quality_score metadata rejected_by n_words site place
    line line_hash cut n_removed_lines key length piece offset sequence_id ids position part host
    path page partners found long_id lines outline name group order tree index leaf subroot proof
    prefix depth n_tokens weight
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  they'll\n\n've 1,000.50 ''s <|endoftext|> \\",
    "ÉCOLE École İstanbul ΟΔΟΣ é ́x 東京 🙂 no break\x1c\x85\x00 end ",
]


def generate_prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + (".\n" if i % 20 == 19 else " ") for i, word in enumerate(words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, ...)`` rows; omitted columns are null."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows with unusual or very long text, duplicates, a conflicting ID and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (10, generate_prose(10, 60_000)),
        *[(11, generate_prose(11))] * 2,
        (12, generate_prose(12)),
        (12, generate_prose(13)),
        (None, generate_prose(14)),
        (None, generate_prose(11)),
        (None, None),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_documents(spark, edge_case_rows()))


def run_reference_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "documents")).create_view("documents")
        return conn.sql(statement).to_arrow_table()
