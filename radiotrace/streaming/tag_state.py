"""Stateful processing that keeps a small Arrow table per tag in Spark's state store."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from radiotrace.operators.roster import filter_active_entries
from radiotrace.scaling.buckets import shipped
from radiotrace.scaling.joins import fits_broadcast
from radiotrace.study import Study


def transform_with_tag_state(
    pings: DataFrame,
    roster: DataFrame,
    study: Study,
    schema: pa.Schema,
    combine_fn: Callable[[pa.Table], pa.Table],
    update_fn: Callable[[pa.Table], tuple[pa.Table, pa.Table]],
) -> DataFrame:
    """Apply ``update_fn`` to each active tag in a micro-batch of pings and emit its output.

    Both functions receive IDs as bytes, and their results are cast to ``schema``.

    Args:
        combine_fn: Pre-aggregates the pings of many tags on the map side, so that even a heavily
            skewed tag sends only a few rows to a single task.
        update_fn: Takes one tag's state rows together with its new partial aggregates, and returns
            the new state rows and the output rows.
    """
    combine_fn, update_fn, spark_schema = (
        shipped(combine_fn),
        shipped(update_fn),
        from_arrow_schema(schema),
    )

    def cast_to_schema(rows: pa.Table) -> pa.Table:
        return rows.select(schema.names).cast(schema)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cast_to_schema(combine_fn(pa.table(batch))).to_batches()

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_tables = [
            pa.table({name: pdf[name] for name in schema.names}, schema) for pdf in pdfs
        ]
        state_batches = (
            pa.ipc.read_record_batch(buf, schema)
            for buf in (state.getOption or [[]])[0]
        )
        new_state, output = update_fn(
            pa.concat_tables(
                [pa.Table.from_batches(state_batches, schema), *new_tables]
            )
        )
        batches = cast_to_schema(new_state).combine_chunks().to_batches()
        state.update(([batch.serialize().to_pybytes() for batch in batches],))
        yield cast_to_schema(output).to_pandas(use_threads=False)

    def cast_columns(rows: DataFrame, from_type: str, to_type: str) -> DataFrame:
        return rows.withColumns(
            {
                c: F.col(c).cast(to_type)
                for c, dtype in rows.dtypes
                if dtype == from_type
            }
        )

    active_tags = filter_active_entries(roster, study.season).selectExpr(
        "binary(tag_id) AS tag_id"
    )
    pings = cast_columns(pings, "string", "binary")
    # Drop inactive tags first if a broadcast join avoids the shuffle; otherwise pre-aggregate first.
    if fits_broadcast(active_tags):
        active_pings = pings.join(F.broadcast(active_tags), "tag_id", "left_semi")
        partial_aggs = active_pings.mapInArrow(pre_aggregate, spark_schema)
    else:
        partial_aggs = pings.mapInArrow(pre_aggregate, spark_schema).join(
            active_tags, "tag_id", "left_semi"
        )
    updates = partial_aggs.groupBy("tag_id").applyInPandasWithState(
        update_state,
        spark_schema,
        "rows array<binary>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return cast_columns(updates, "binary", "string")


@shipped
def reduced(rows: pa.Table, keys: list[str], **measures: tuple[str, str]) -> pa.Table:
    """Group by ``keys`` and compute each measure, given as ``name=(column, aggregate)``."""
    aggregated = rows.group_by(keys, use_threads=False).aggregate(
        list(measures.values())
    )
    return aggregated.rename_columns(
        {"_".join(measure): name for name, measure in measures.items()}
    )


def aggregate_over_tag(rows: pa.Table, column: str, agg_name: str) -> np.ndarray:
    """Compute a window aggregate of ``column`` partitioned by tag, with one value per input row."""
    tag_aggs = reduced(rows, ["tag_id"], value=(column, agg_name))
    return (
        tag_aggs["value"]
        .take(pc.index_in(rows["tag_id"], tag_aggs["tag_id"]))
        .to_numpy()
    )
