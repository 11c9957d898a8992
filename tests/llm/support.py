"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsift.llm.corpus import SCHEMAS
from seedsift.runtime import local_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """score clauses row row_key copy label node set size source_size target position rank
    host path rule verdict id changes origin text_hash lang_pred content seen _salt""".split()


def random_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(5, 8))) for _ in range(num_words)
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return local_frame(spark, rows, SCHEMAS[name]).coalesce(2)


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", (document(*pair) for pair in enumerate(texts)))


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, wordless texts, a very long text, and duplicate rows and IDs."""
    return [
        document(9001, None),
        document(9002, ""),
        document(9003, " \t\n"),
        document(9004, "12 ... 34 !"),
        document(9005, random_text(9005, 60_000)),
        document(9006, random_text(9006, 30), lang=None, source=None),
        document(9007, random_text(9007, 30)),
        document(9007, random_text(9007, 30)),
        document(9007, random_text(9008, 30)),
        document(None, random_text(9009, 30)),
        document(-(2**63), "Ünï ́cödé 東京 😀 \x00 text"),
        document(2**63 - 1, "word"),
        (None, None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("theirs") for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        extra_columns | {"odd name.x": F.create_map(F.lit("a"), F.lit(1))}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
