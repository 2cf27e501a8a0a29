"""Small test corpora and assertion helpers. All text is synthetic."""

import math
import random
import unicodedata
from pathlib import Path

import duckdb

from tests.support import assert_rows, collect_rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
# Column names that the operators use internally, and that input columns could collide with.
CONFLICTING_COLUMNS = (
    "address block bucket copy count draw fingerprint key label n order part place record row "
    "segment size span term text_key weight word a.b cell cluster fold point statistics x"
).split()


def random_text(seed, n_words, vocabulary=5000):
    """Generate seeded random text from a vocabulary of the given size."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrt")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def plain_words(text):
    """Tokenize text into lowercase runs of letters, marks and digits."""
    chars = (c if unicodedata.category(c)[0] in "LMN" else " " for c in text or "")
    return tuple("".join(chars).lower().split())


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "?!"),
    (None, random_text("no id", 30)),
    (None, None),
    (9005, random_text("twice", 30)),
    (9005, random_text("twice", 30)),
    (9005, random_text("same id", 30)),
    (9006, "Ünï\x00códe İ ΣΊΣΥΦΟΣ 漢字 🙂\u00a0e\u0301\u2028end"),
    (9007, random_text("long", 20_000)),
]


def make_documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame of up to three partitions, adding a column for each conflicting name."""
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return table(spark, schema, rows).coalesce(3).selectExpr("*", *extra_columns)


def assert_extra_columns_preserved(result):
    """Assert that the extra columns added by ``make_documents`` are unchanged in an Arrow table."""
    assert all(
        set(result[name].to_pylist()) <= {"mine"} for name in CONFLICTING_COLUMNS
    )


def make_embeddings(spark, rows):
    """Like ``make_documents``, for ``(vec_id, embedding)`` rows."""
    return make_documents(spark, rows, EMBEDDINGS_SCHEMA)


def invalid_vector_rows(width):
    """Return rows whose vector is null, has the wrong length, or has a null or non-finite element."""
    invalid_values = (None, math.nan, math.inf, -math.inf)
    vectors = [
        None,
        [],
        [1.0] * (width + 1),
        *([1.0] * (width - 1) + [value] for value in invalid_values),
    ]
    return list(enumerate(vectors, 9000))


def assert_matches_sql(result, sql, data_dir, table_name="documents"):
    """Assert that the columns and rows match a DuckDB query over one table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
        expected = connection.sql(sql).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
