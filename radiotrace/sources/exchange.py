"""CSV import and export for exchanging detections with other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiotrace.sources.versions import VersionLog

MAX_ROWS_PER_FILE = 5_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_detections(detections: DataFrame, folder: str) -> str:
    """Write detections as CSV files sorted by time, then tag, and return the output path."""
    # The extra sort keys let Spark split rows with the same timestamp and tag across partitions.
    sorted_df = detections.orderBy("ping_time", "tag_id", "node_id", "rssi").selectExpr(
        "ping_time AS time", "radio_id", "tag_id", "rssi", "node_id"
    )
    with VersionLog(detections.sparkSession, folder).write() as path:
        writer = sorted_df.write.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        writer.csv(
            path, nullValue="NA", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )
    return path


def import_detections(spark: SparkSession, path: str) -> DataFrame:
    """Read detections exported by this or another tool, failing on a malformed header or cell.

    Tag and node ids are never null, so ``NA`` in those columns is kept as a literal string.
    """
    schema = (
        "time timestamp, radio_id bigint, tag_id string, rssi double, node_id string"
    )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, enforceSchema=False)
    return reader.csv(path, nullValue="NA", multiLine=True, mode="FAILFAST").selectExpr(
        "time AS ping_time",
        "radio_id",
        "nvl(tag_id, 'NA') AS tag_id",
        "rssi",
        "nvl(node_id, 'NA') AS node_id",
    )
