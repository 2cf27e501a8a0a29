"""Near-duplicate detection using BagMinHash LSH banding and exact verification.

Two texts are *linked* if they share an LSH bucket (one band of their signatures) and the exact
similarity of their shingle bags meets the threshold. Duplicate classes are the connected components
of these links. Large buckets lose no link that affects the components, even though a bucket's pairs
are never enumerated:

1. Exact duplicates are collapsed up front.
2. Each text is verified against the hub (most central member) of each of its buckets. This resolves
   nearly all buckets by putting their members in one class.
3. For buckets that still span several classes, prefix filtering (Xiao et al., 2008) prunes most
   candidate pairs. The remaining texts are compared exactly, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiotrace.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    flatten_lists,
    unflatten_lists,
    offsets_to_parent_indices,
    splitmix64,
    value_lengths,
    sliced_udf,
    slice_by_weight,
)
from radiotrace.llm.bag_minhash import build_shingle_bags, compute_signatures
from radiotrace.llm.rows import (
    doc_id,
    serialise_non_text_columns,
    text_key,
    text_or_empty,
)
from radiotrace.scaling.components import compute_component_labels, lowest_reachable
from radiotrace.scaling.joins import join_lookup, apply_bloom_filter
from radiotrace.session import Stage, staged, staging

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-12
# Minimum weight, in shingles, that a text contributes to a cell, however short it is.
_MIN_WEIGHT = 500
_MAX_MATRIX_CELLS = 1 << 22

# For lookup tables that grow with the corpus, where the broadcast size check is not worth running.
_salted_join = partial(join_lookup, small=False)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a false negative probability of 3e-6.
    ``cell_weight``, about half the number of shingles in a tile, affects only speed and memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    cell_weight: int = 128_000

    @property
    def overlap_share(self) -> float:
        """Minimum overlap for two bags to be similar, as a fraction of their combined weight."""
        return self.threshold / (1 + self.threshold) - _TOLERANCE


def assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a class of exact and near duplicates, comparing full texts.

    Null text is treated as empty, and a text without words matches only identical texts. Rows with
    a null or duplicate id are each assigned by their own text. Other columns are ignored, and empty
    input returns no rows.

    Returns:
        ``doc_id``, ``text_key``, ``class_size`` in rows, and ``class_id`` and ``class_key``: the
        id and text key of the class's first row, ordered by id (nulls last) and then by text key.
    """
    with staging(docs.sparkSession) as stage:
        sketch = sliced_udf(
            partial(_compute_lsh_buckets, similarity),
            "weight long, buckets array<long>",
            row_weight=3000,
        )(text_or_empty())
        sketched_docs = stage(
            docs.select(doc_id(), text_key().alias("key"), sketch.alias("sketch"))
        )
        distinct_texts = stage(
            sketched_docs.groupBy("key").agg(
                F.expr("count(*) AS count"),
                F.expr("min(doc_id) AS doc_id"),
                F.expr("first(sketch.weight) AS weight"),
                F.expr("first(sketch.buckets) AS buckets"),
            )
        )
        labels = _find_duplicate_components(docs, distinct_texts, similarity, stage)
        labelled_df = stage(_apply_labels(distinct_texts.drop("buckets"), labels))
        classes = stage(
            labelled_df.groupBy("label")
            .agg(
                F.expr("min(struct(doc_id IS NULL, doc_id, key)) AS first"),
                F.expr("sum(count) AS class_size"),
                F.expr("count(*) AS count"),
            )
            .selectExpr(
                "label",
                "first.doc_id AS class_id",
                "first.key AS class_key",
                "class_size",
                "count",
            )
        )
        class_by_key = join_lookup(
            labelled_df.select("key", "label"),
            classes.drop("count"),
            ["label"],
            spread_by="key",
            counts=classes,
        )
        result = join_lookup(
            sketched_docs,
            stage(class_by_key),
            ["key"],
            spread_by="doc_id",
            counts=distinct_texts,
        )
        return staged(
            result.drop("sketch", "label").withColumnRenamed("key", "text_key")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the first row of each duplicate class unchanged.

    Rows are ordered by id (nulls last), then by text key, then by the remaining columns. Texts are
    compared in full regardless of length. Null and empty texts form one class, and empty input
    returns no rows.
    """
    classes = assign_duplicate_classes(docs, similarity)
    duplicate_keys = (
        classes.where("text_key <> class_key").select("text_key").distinct()
    )
    sort_key = F.struct(
        F.isnull("doc_id"), "doc_id", serialise_non_text_columns(docs), F.isnull("text")
    )
    return (
        docs.select(
            text_key().alias("text_key"),
            F.struct("*").alias("row"),
            sort_key.alias("order"),
        )
        .groupBy("text_key")
        .agg(F.min_by("row", "order").alias("row"))
        .join(duplicate_keys, "text_key", "left_anti")
        .select("row.*")
    )


def _find_duplicate_components(
    docs: DataFrame,
    distinct_texts: DataFrame,
    similarity: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    """Return the ``component`` of each ``vertex`` (text key) that shares a bucket with another."""
    members = stage(_find_shared_bucket_members(distinct_texts, stage))
    texts = stage(_join_member_texts(docs, members, stage))

    spokes = texts.selectExpr("key", "text", "explode(hubs) AS hub")
    hubs = texts.where("count > 0").selectExpr(
        "key AS hub", "text AS hub_text", "count"
    )
    candidate_pairs = _salted_join(
        spokes, hubs, ["hub"], spread_by="key", counts=hubs
    ).selectExpr("array(hub, key) AS labels", "array(hub_text, text) AS texts")
    hub_components = compute_component_labels(
        stage(_verify_candidate_links(candidate_pairs, similarity)), stage
    )

    cells = stage(
        _assign_unresolved_to_cells(
            stage(_apply_labels(members, hub_components)), similarity, stage
        )
    )
    unresolved_df = cells.join(
        apply_bloom_filter(texts.select("key", "text"), cells, "key"), "key"
    )
    tiles = _build_candidate_tiles(stage(unresolved_df), similarity, stage)
    tile_components = compute_component_labels(
        stage(_verify_candidate_links(tiles, similarity)), stage
    )
    component_by_label = tile_components.selectExpr("vertex AS label", "component")
    return join_lookup(
        stage(_apply_labels(texts.select("key"), hub_components)),
        component_by_label,
        ["label"],
        "left",
        spread_by="key",
    ).selectExpr("key AS vertex", "nvl(component, label) AS component")


def _apply_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component ``label`` for each row's ``key``, defaulting to the key itself."""
    labelled_df = df.join(
        labels.selectExpr("vertex AS key", "component AS label"), "key", "left"
    )
    return labelled_df.withColumn("label", F.coalesce("label", "key"))


def _find_shared_bucket_members(distinct_texts: DataFrame, stage: Stage) -> DataFrame:
    """Return one row per text and bucket of two or more, with the bucket's ``count`` and ``hub``.

    The hub is the member whose buckets have the largest total size. Among edited copies this is the
    one closest to the original, so most other members are similar to it.
    """
    members = distinct_texts.selectExpr("key", "weight", "explode(buckets) AS bucket")
    shared_buckets = stage(members.groupBy("bucket").count().where("count > 1"))
    members = apply_bloom_filter(members, shared_buckets, "bucket")
    members = _salted_join(
        members, shared_buckets, ["bucket"], spread_by="key", counts=shared_buckets
    )
    members = stage(
        members.withColumn("company", F.expr("sum(count) OVER (PARTITION BY key)"))
    )
    hubs = stage(
        members.groupBy("bucket").agg(F.expr("max(struct(company, key)).key AS hub"))
    )
    return _salted_join(
        members.drop("company"),
        hubs,
        ["bucket"],
        spread_by="key",
        counts=shared_buckets,
    )


def _join_member_texts(docs: DataFrame, members: DataFrame, stage: Stage) -> DataFrame:
    """Return each member's ``text``, its ``hubs`` (excluding itself) and its ``count`` of spokes.

    Exact duplicates are dropped map-side and all three tables share the join key, so the texts are
    shuffled only once.
    """
    hubs_by_key = stage(
        members.groupBy("key").agg(F.expr("collect_set(nullif(hub, key)) AS hubs"))
    )
    spoke_counts = hubs_by_key.selectExpr("explode(hubs) AS key").groupBy("key").count()
    keyed_docs = docs.select(text_key().alias("key"), text_or_empty().alias("text"))
    texts = apply_bloom_filter(keyed_docs, hubs_by_key, "key").dropDuplicates(["key"])
    return texts.join(hubs_by_key, "key").join(spoke_counts, "key", "left")


def _assign_unresolved_to_cells(
    members: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Assign a size-bounded ``cell`` to each text in a bucket that may still have an undetected link.

    Texts in a cell share a hub, so they have mostly the same comparison candidates. Texts outside
    the hub's dominant class get separate cells, so that comparisons within that class are skipped.
    """
    members = members.where("count > 2")
    buckets = stage(
        members.groupBy("bucket", "count").agg(
            F.expr("min(label) <> max(label) AS mixed")
        )
    )
    mixed_buckets = buckets.where("mixed").select("bucket")
    unresolved_df = stage(
        join_lookup(
            members,
            mixed_buckets,
            ["bucket"],
            "left_semi",
            spread_by="key",
            counts=buckets,
        )
        .groupBy("key", "label", "weight")
        .agg(F.expr("max(struct(count, hub)).hub AS hub"))
    )
    load_expr = f"sum(greatest(weight, {_MIN_WEIGHT})) / {similarity.cell_weight}"
    hub_loads = stage(
        unresolved_df.groupBy("hub", "label")
        .agg(F.expr(f"{load_expr} AS load"), F.expr("count(*) AS count"))
        .groupBy("hub")
        .agg(
            F.expr("max(struct(load, label)).label AS usual"),
            F.expr("ceil(max(load)) AS usual_cells"),
            F.expr("greatest(ceil(sum(load) - max(load)), 1) AS other_cells"),
            F.expr("sum(count) AS count"),
        )
    )
    salt_expr = "pmod(xxhash64(key), if(label = usual, usual_cells, other_cells))"
    return join_lookup(
        unresolved_df, hub_loads, ["hub"], spread_by="key", counts=hub_loads
    ).selectExpr(
        "key", "label", "weight", f"xxhash64(hub, label = usual, {salt_expr}) AS cell"
    )


def _build_candidate_tiles(
    texts: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return the ``labels`` and ``texts`` of each tile: a pair of cells that may link two classes.

    Uses prefix filtering, with each bag's units ordered rarest first. At their first shared unit,
    similar bags must both have enough units remaining (``left``) to reach the required overlap.
    Widely shared passages sort too late to generate candidates.
    """
    units = sliced_udf(partial(_expand_bag_units, similarity), "array<long>")("text")
    bags = stage(texts.select("key", units.alias("units")))
    exploded_units = bags.selectExpr("key", "explode(units) AS unit")
    shared_units = stage(exploded_units.groupBy("unit").count().where("count > 1"))
    frequency_window = Window.partitionBy("key").orderBy(F.desc("count"), "unit")
    prefix_index = stage(
        _salted_join(
            exploded_units, shared_units, ["unit"], spread_by="key", counts=shared_units
        )
        .withColumn("left", F.row_number().over(frequency_window))
        .join(texts.drop("text"), "key")
        .where(F.col("left") >= (similarity.threshold - _TOLERANCE) * F.col("weight"))
        .groupBy("unit", "cell")
        .agg(
            F.expr("if(min(label) = max(label), min(label), NULL) AS label"),
            F.expr("min(weight) AS weight"),
            F.expr("max(left) AS left"),
        )
    )
    # Each unit has one dominant class, so only entries outside it need to probe the index.
    dominant_labels = stage(
        prefix_index.groupBy("unit", "label")
        .count()
        .groupBy("unit")
        .agg(
            F.expr("max(struct(count, label)).label AS usual"),
            F.expr("sum(count) AS count"),
            F.expr("count(*) > 1 OR count(label) = 0 AS contested"),
        )
        .where("contested")
    )
    prefix_index = stage(
        join_lookup(
            prefix_index,
            dominant_labels,
            ["unit"],
            spread_by="cell",
            counts=dominant_labels,
        )
    )
    probes = prefix_index.where("nvl(label <> usual, true)").selectExpr(
        "unit",
        *(f"{name} AS other_{name}" for name in ("cell", "label", "weight", "left")),
    )
    is_candidate = F.expr("nvl(label <> other_label, true)") & (
        F.least("left", "other_left")
        >= similarity.overlap_share * F.expr("weight + other_weight")
    )
    tiles = stage(
        join_lookup(
            prefix_index,
            probes,
            ["unit"],
            spread_by="cell",
            condition=is_candidate,
            counts=dominant_labels,
        )
        .selectExpr("array_distinct(sort_array(array(cell, other_cell))) AS tile")
        .distinct()
        .withColumn("cell", F.explode("tile"))
    )
    cells = texts.groupBy("cell").agg(
        F.expr("collect_list(struct(label, text)) AS members")
    )
    return (
        _salted_join(tiles, cells, ["cell"], spread_by="tile")
        .groupBy("tile")
        .agg(F.expr("flatten(collect_list(members)) AS members"))
        .selectExpr("members.label AS labels", "members.text AS texts")
    )


def _verify_candidate_links(
    tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) between the ``labels`` of each tile's similar ``texts``."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, offsets = flatten_lists(batch["texts"])
            for tile_slice in slice_by_weight(
                np.diff(lengths_to_offsets(value_lengths(texts))[offsets]), SLICE_BYTES
            ):
                labels, tile_offsets = flatten_lists(batch["labels"][tile_slice])
                units, bag_offsets = flatten_lists(
                    _expand_bag_units(similarity, batch["texts"][tile_slice].flatten())
                )
                roots = [
                    start
                    + _find_component_roots(
                        units.to_numpy(), bag_offsets[start : stop + 1], similarity
                    )
                    for start, stop in pairwise(tile_offsets)
                ]
                edges = pa.table({"a": labels.take(np.concatenate(roots)), "b": labels})
                edges = edges.filter(pc.not_equal(edges["a"], edges["b"]))
                yield from edges.group_by(["a", "b"]).aggregate([]).to_batches()

    return tiles.mapInArrow(verify_partition, "a binary, b binary")


def _compute_lsh_buckets(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    weights = np.bincount(bags.text, bags.weight, len(texts)).astype(np.int64)
    signatures = compute_signatures(
        bags, len(texts), similarity.bands * similarity.band_size
    )
    band_rows = np.split(
        signatures[weights > 0].view(np.uint64), similarity.band_size, axis=1
    )
    band_seeds = splitmix64(np.arange(similarity.bands, dtype=np.uint64))
    buckets = reduce(lambda acc, row: splitmix64(acc ^ row), band_rows, band_seeds)
    buckets = unflatten_lists(
        buckets.view(np.int64).ravel(),
        lengths_to_offsets(similarity.bands * (weights > 0)),
    )
    return pa.StructArray.from_arrays([weights, buckets], ["weight", "buckets"])


def _expand_bag_units(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    text_idx, units = build_shingle_bags(texts, similarity.shingle_words).units()
    return unflatten_lists(
        units, lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    )


def _find_component_roots(
    units: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return, for each bag in a tile, the lowest index in its component of the exact similarity graph."""
    weights = np.diff(offsets)
    unit_ids, _ = pd.factorize(units[offsets[0] : offsets[-1]])
    is_shared = np.bincount(unit_ids) > 1
    bag_idx = offsets_to_parent_indices(offsets)[is_shared[unit_ids]]
    col_idx = np.cumsum(is_shared)[unit_ids[is_shared[unit_ids]]] - 1
    overlaps = np.zeros((len(weights), len(weights)))
    block_width = _MAX_MATRIX_CELLS // len(weights)
    for start in range(0, is_shared.sum(), block_width):
        in_block = (col_idx >= start) & (col_idx < start + block_width)
        incidence = np.zeros(
            (len(weights), col_idx[in_block].max() + 1 - start), np.float32
        )
        incidence[bag_idx[in_block], col_idx[in_block] - start] = 1
        overlaps += incidence @ incidence.T
    is_similar = overlaps >= similarity.overlap_share * np.add.outer(weights, weights)
    return lowest_reachable(len(weights), *np.nonzero(is_similar))
