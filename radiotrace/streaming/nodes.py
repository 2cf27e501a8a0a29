"""Streaming status of the receiver nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.streaming.job import StatefulJob
from radiotrace.streaming.upserts import UpsertTable


class NodeStatusBoard(StatefulJob):
    """Maintains each node's latest report time, battery level and position.

    These are ``max`` aggregates, so Spark's built-in streaming aggregation manages the state and
    emits the nodes updated by each batch. Ties between reports are broken by lowest battery level,
    and ties between positions by lowest longitude, then latitude.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        schema = (
            "node_id string, last_report timestamp, battery_volts double, last_fix timestamp, "
            "lon double, lat double"
        )
        self.board = UpsertTable(spark, f"{folder}/board", ["node_id"], schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        has_gps_fix = "abs(longitude) + abs(latitude) > 0"
        fix_struct = "struct(report_time, -longitude AS west, -latitude AS south)"
        return (
            stream.filter("node_id IS NOT NULL AND report_time IS NOT NULL")
            .groupBy("node_id")
            .agg(
                F.expr("max(struct(report_time, -battery_volts AS drain)) AS report"),
                F.expr(f"max(if({has_gps_fix}, {fix_struct}, NULL)) AS fix"),
            )
            .selectExpr(
                "node_id",
                "report.report_time AS last_report",
                "-report.drain AS battery_volts",
                "fix.report_time AS last_fix",
                "-fix.west AS lon",
                "-fix.south AS lat",
            )
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.board.replace(batch_id, changes, changes)

    def read(self) -> DataFrame:
        return self.board.read()
