"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.frames import create_small_dataframe

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ka lo mi ne su ta ri po"

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "block bucket cell count digest document epoch file kept label lot n_tokens page part position "
    "pretoken rank score section shard size slot spans vector weight window _digest _metadata a.b"
).split()


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a corpus from `(doc_id, text, lang, source)` tuples. Omitted fields are null."""
    return with_conflicting_columns(
        create_small_dataframe(
            spark, [(*row, None, None)[:4] for row in rows], CORPUS_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def words(rng: random.Random, count: int, syllables: str = SYLLABLES) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int, **options) -> str:
    return " ".join(words(random.Random(seed), count, **options))


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, blanks, duplicate rows and ids, non-ASCII and very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, "a row without an id"),
        (903, "The same ROW twice"),
        (903, "The same ROW twice"),
        (904, "one id"),
        (904, "with two texts"),
        (905, "ÉTÉ été ΟΔΟΣ İ ß 日本語 😀 a b \x00 é"),
        (-906, generate_text(906, 200_000)),
        (2**62, "x" * 300_000),
    ]
