"""Small synthetic documents for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "digest",
    "document",
    "row",
    "winner",
    "verdict",
    "text_key",
    "node",
    "length",
    "a.b",
)


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate `n_words` random pseudo-words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "?! 123"),
    (5, generate_text("long", 60_000)),
    (6, generate_text("repeated", 30)),
    (6, generate_text("repeated", 30)),
    (6, generate_text("same id", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-7, "İstanbul ΟΔΟΣ J̌ é 日本語 👍🏽 a b c\x85d\x1fe\0f"),
    (2**62, "It's <|endoftext|> <|ENDOFTEXT|> we'll.'s 3.14, a.b,c"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: list
) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) rows, adding `CONFLICTING_COLUMNS`."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)
