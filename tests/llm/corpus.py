"""Small tables for the training-data tests. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va we xi yo zu".split()

# Null, empty and blank values, unusual whitespace, non-Latin scripts, and non-ASCII uppercase characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two\twords",
    "no\xa0break\u2003here \x1f\x00 \x85",
    "日本語のテキスト 🙂🙂 ÉCOLE école İ ΟΔΟΣ",
    "line\r\nline\r\nline\n\nline",
    "x" * 5000,
]


def generate_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate sentences of synthetic words, with a line break every ``words_per_line`` words if set."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    for i in range(0, num_words, 9):
        words[i], words[i - 1] = words[i].capitalize(), words[i - 1] + "."
    step = words_per_line or num_words or 1
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, num_words, step))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = "".join(rng.choices(SYLLABLES, k=6))
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], id_column: str, *text_columns: str
) -> DataFrame:
    schema = pa.schema(
        {id_column: pa.int64(), **dict.fromkeys(text_columns, pa.string())}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id", "text")


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "page_id", "url", "html")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*",
        *(
            f"'theirs' AS `{name}`"
            for name in f"row {column_names} dotted.name".split()
        ),
    )
