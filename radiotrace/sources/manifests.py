"""Read and parse the vendor's responses that list the files available for download."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.functions.text import is_single_json_value, parse_json
from radiotrace.scaling.buckets import repartition_if_underparallelized
from radiotrace.sources.files import source_file_path
from radiotrace.sources.folders import create_folder

# One schema per nesting level, so a malformed list or entry does not invalidate the whole response.
RESPONSE_SCHEMA = "files map<string, string>"
LIST_SCHEMA = "array<string>"
ENTRY_SCHEMA = "id string, name string"
# Uniquely identifies a saved response, even if a later one is saved under the same name.
LISTING_KEY_SCHEMA = "response_id string, fetched_at timestamp, size_bytes bigint"

_MAX_PUSHDOWN_TIMESTAMPS = 200


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses saved under a folder, using file modification time as ``fetched_at``."""
    create_folder(spark, folder)
    reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    responses = reader.text(folder, wholetext=True)
    return responses.select(
        *_listing_key_columns(spark, folder), F.col("value").alias("body")
    )


def read_new_listings(
    folder: str,
    processed_keys: DataFrame,
    max_timestamps: int = _MAX_PUSHDOWN_TIMESTAMPS,
) -> DataFrame:
    """Like ``read_listings``, but avoid opening the responses in ``processed_keys``.

    ``processed_keys`` has the columns of ``LISTING_KEY_SCHEMA``. Spark prunes files with a filter
    on modification time. The filter lists the oldest timestamps of the unprocessed files and, if
    it reaches ``max_timestamps``, also matches all later files. No response is missed regardless
    of its timestamp, but one may be read more than once.
    """
    spark = processed_keys.sparkSession
    listings = read_listings(processed_keys.sparkSession, folder)
    saved_files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    new_keys = saved_files.select(*_listing_key_columns(spark, folder)).join(
        processed_keys, processed_keys.columns, "left_anti"
    )
    sorted_times = (
        new_keys.selectExpr("unix_micros(fetched_at) AS time")
        .distinct()
        .orderBy("time")
    )
    timestamps = [
        f"timestamp_micros({micros})" for (micros,) in sorted_times.take(max_timestamps)
    ]
    predicates = [f"fetched_at IN ({', '.join(timestamps)})" if timestamps else "false"]
    if len(timestamps) == max_timestamps:
        predicates.append(f"fetched_at > {timestamps[-1]}")
    return listings.filter(" OR ".join(predicates))


def parse_offered_files(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per named entry, replacing ``body`` with the entry's fields.

    The added columns are ``file_type``, ``file_id`` and ``file_name``.
    """
    other_columns = [column for column in responses.columns if column != "body"]
    raw_entries = parse_json("entries", LIST_SCHEMA)
    fallback_entries = F.transform(
        raw_entries, lambda entry: parse_json(entry, ENTRY_SCHEMA)
    )
    entries = F.coalesce(
        parse_json("entries", f"array<struct<{ENTRY_SCHEMA}>>"), fallback_entries
    )
    return (
        repartition_if_underparallelized(responses, "response_id")
        .select(
            *other_columns, F.explode(_parse_file_lists()).alias("file_type", "entries")
        )
        .select(*other_columns, "file_type", F.inline(entries))
        .filter("name IS NOT NULL")
        .withColumnsRenamed({"id": "file_id", "name": "file_name"})
    )


def find_manifest_problems(responses: DataFrame) -> DataFrame:
    """Return ``response_id`` and ``problem`` for responses with no parsable ``files`` map."""
    problem = (
        F.when(F.isnull("body"), "no body")
        .when(~is_single_json_value("body"), "malformed JSON")
        .otherwise("no map of files")
    )
    return responses.filter(_parse_file_lists().isNull()).select(
        "response_id", problem.alias("problem")
    )


def _listing_key_columns(spark: SparkSession, folder: str) -> list[Column]:
    return [
        source_file_path(spark, folder).alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
    ]


def _parse_file_lists() -> Column:
    return F.when(
        is_single_json_value("body"), parse_json("body", RESPONSE_SCHEMA)["files"]
    )
