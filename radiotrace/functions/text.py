"""Parsing of file names, CSV and JSON in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords in a station file's name that identify the file type.
FILE_KIND_PATTERN = "gps|node-health|raw"

# Possessive quantifiers prevent backtracking and stack overflows on very long cells. The closing
# quote is optional to tolerate truncated files.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PREFIX_PATTERN = rf'(?: *+"{_QUOTED_CONTENT_PATTERN}"?+)?+'
_RECORD_PATTERN = (
    rf"{_QUOTED_PREFIX_PATTERN}[^,\n]*+(?:,{_QUOTED_PREFIX_PATTERN}[^,\n]*+)*+"
)
_COMMA_AND_CELL_PATTERN = rf",({_QUOTED_PREFIX_PATTERN}[^,]*+)"
_NUMBER_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def detect_file_kind(file_name: Column | str) -> Column:
    """Return ``gps``, ``node_health`` or ``raw`` from the first keyword in a file name, or null."""
    return F.translate(F.regexp_substr(file_name, F.lit(FILE_KIND_PATTERN)), "-", "_")


def strip_bom(text: str) -> Column:
    """Remove a leading byte-order mark from a string column."""
    return F.expr(rf"if(startswith({text}, '\uFEFF'), substring({text}, 2), {text})")


def split_csv_records(text: Column, multiline: bool) -> Column:
    """Split CSV text into non-blank records, stripping LF or CRLF line endings.

    With ``multiline``, a quoted cell may contain line breaks. Otherwise every line is a record, so
    an unbalanced quote in a machine-generated log cannot corrupt subsequent records.
    """
    records = (
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
        if multiline
        else F.split(text, "\n")
    )
    return F.filter(
        F.transform(records, lambda record: F.rtrim(record, F.lit("\r"))),
        lambda record: record.rlike(r"[^\x00- ]"),
    )


def split_csv_cells(record: Column) -> Column:
    """Split a CSV record into cells, removing enclosing quotes and unescaping doubled quotes."""

    def unquote(cell: Column) -> Column:
        stripped = F.regexp_replace(cell, rf'\A *+"({_QUOTED_CONTENT_PATTERN})"?', "$1")
        return F.when(
            stripped != cell, F.replace(stripped, F.lit('""'), F.lit('"'))
        ).otherwise(cell)

    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_CELL_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_cells, unquote)).otherwise(
        F.split(record, ",")
    )


def clean_cell(cell: Column | str) -> Column:
    """Trim a cell; return null if it is empty or ``NA``."""
    trimmed = F.trim(cell)
    return F.when(~trimmed.isin("", "NA"), trimmed)


def parse_number(text: Column | str) -> Column:
    """Parse an entire string as a finite decimal number; return null otherwise."""
    number = F.regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse strict JSON with an explicit schema, yielding null where the text does not match it."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_single_json_value(text: str) -> Column:
    """Check whether a string column contains exactly one complete JSON value.

    Spark stops parsing after the first value, so trailing content would go undetected. Wrapping
    the text in an array forces the parser to consume all of it to reach the next element.
    """
    return F.expr(f"json_array_length(concat('[', {text}, ',0]')) <=> 2")
