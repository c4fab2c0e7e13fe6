"""Helpers for small test corpora. All words, languages, addresses and numbers are synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.compare import to_multiset
from vitalmatch.llm.sql import load_statement
from vitalmatch.sources.literals import create_literal_df

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "ka": ["ka", "ki", "ro", "tu", "mek", "sa"],
    "lo": ["lo", "lé", "ux", "ne", "ri", "sa"],
    "zu": ["zu", "sch", "öl", "ber", "tu", "ig"],
}
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "version",
        "_key",
        "_result",
        "doc",
        "count",
        "size",
        "start",
        "end",
        "word",
        "label",
    ),
    *(
        "score",
        "rank",
        "rate",
        "domain",
        "keep",
        "host",
        "n_words",
        "n_tokens",
        "component_id",
    ),
    *("removed", "personal_data", "redacted", "copy", "content", "prediction", "a.b c"),
)


def prose(lot: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate random text with one to four syllables per word."""
    words = (
        "".join(lot.choices(SYLLABLES[lang], k=lot.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def junk(lot: random.Random, n_words: int) -> str:
    """Generate low-quality text with symbol noise, uppercase exclamations or one repeated word."""
    words = prose(lot, n_words).split()
    variants = [
        [f"{w}###" for w in words],
        [f"{w.upper()}!!" for w in words],
        words[:1] * n_words,
    ]
    return " ".join(lot.choice(variants))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_LOWER_CASE)


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall("[^ \t-\r]+", ascii_lower(text))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions, adding any missing ``CONFLICTING_COLUMNS``."""
    rows = create_literal_df(spark, rows, schema).repartition(3)
    extra_cols = (
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in rows.columns
    )
    return rows.selectExpr("*", *extra_cols)


def assert_preserves_extra_columns(result: DataFrame, *output_cols: str) -> None:
    """Assert that each conflicting column appears once, as a string unless in ``output_cols``."""
    assert sorted(
        name for name in result.columns if name in CONFLICTING_COLUMNS
    ) == sorted(CONFLICTING_COLUMNS)
    types = dict(result.dtypes)
    assert {types[name] for name in CONFLICTING_COLUMNS if name not in output_cols} == {
        "string"
    }


def assert_equals_sql(spark: SparkSession, job, data_dir: str) -> None:
    """Assert that a job's columns and rows match those of the SQL query with the same name."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(load_statement(job.__name__))
    result = job(spark, data_dir)
    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(expected.fetchall()) != {}
