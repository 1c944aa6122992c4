"""Cluster near duplicates by shared bucket, without enumerating all candidate pairs.

Each bucket is split into cells of bounded size, and each cell emits only the links needed to
connect its similar members. Every cell of an oversized bucket also includes the bucket's pivot
(the member with the most copies), so a large group of near duplicates is connected in linear
time. Members left outside the bucket's largest component are then compared with the whole
bucket, one cell pair at a time. The resulting components are identical to those from verifying
every candidate pair.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.llm.components import connected_components
from txgate.operators.joins import salted_join
from txgate.sources.workspace import Stage

LINK_SCHEMA = "node BIGINT, other BIGINT"

# Takes rows with a `nodes` array and returns links connecting the similar nodes in each row.
LinkVerifier = Callable[[DataFrame], DataFrame]


def cluster_near_duplicates(
    nodes: DataFrame, verify: LinkVerifier, cell_size: int, stage: Stage
) -> DataFrame:
    """Cluster distinct items from a materialized table of `node`, `buckets`, `copies`, `first`.

    `copies` is an item's occurrence count and `first` is its lowest-sorting occurrence. Returns
    `node` and `copies` for every duplicated or linked item, along with the `first` occurrence
    and total `size` of its cluster.
    """
    if cell_size < 1:
        raise ValueError("a cell must hold at least one member")
    roots = _find_cluster_roots(nodes, verify, cell_size, stage)
    members = stage(
        nodes.join(roots, "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select("node", "copies", "first", F.coalesce("root", "node").alias("root"))
    )
    clusters = members.groupBy("root").agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("size"),
        F.count("*").alias("nodes"),
    )
    joined = salted_join(
        members.drop("first"), clusters, ["root"], ["node"], weight="nodes"
    )
    return joined.select("node", "copies", "first", "size")


def _find_cluster_roots(
    nodes: DataFrame, verify: LinkVerifier, cell_size: int, stage: Stage
) -> DataFrame:
    members = nodes.select("node", "copies", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.max_by("node", "copies").alias("pivot"))
        .filter(F.col("size") > 1)
    )
    candidates = stage(
        salted_join(
            members.drop("copies"), shared_buckets, ["bucket"], ["node"], weight="size"
        )
    )
    roots = connected_components(
        verify(_split_buckets_into_cells(candidates, cell_size)), stage
    )
    oversized_buckets = candidates.filter(F.col("size") > cell_size)
    if oversized_buckets.isEmpty():
        return roots
    cross_cell_links = verify(
        _build_cell_pairs(oversized_buckets, roots, cell_size, stage)
    )
    existing_links = roots.withColumnRenamed("root", "other")
    return connected_components(cross_cell_links.unionByName(existing_links), stage)


def _cell_id(n_cells: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_cells)


def _split_buckets_into_cells(candidates: DataFrame, cell_size: int) -> DataFrame:
    """Split buckets into cells that include the pivot, deduplicating cells across buckets."""
    return (
        candidates.groupBy(
            "bucket", "pivot", _cell_id(F.ceil(F.col("size") / cell_size))
        )
        .agg(F.collect_list("node").alias("nodes"))
        .select(F.sort_array(F.array_union("nodes", F.array("pivot"))).alias("nodes"))
        .distinct()
    )


def _build_cell_pairs(
    oversized_buckets: DataFrame, roots: DataFrame, cell_size: int, stage: Stage
) -> DataFrame:
    """Pair each cell of nodes outside a bucket's largest component with all the bucket's cells."""
    labelled = stage(
        oversized_buckets.join(roots, "node", "left").select(
            "bucket", "node", F.coalesce("root", "node").alias("root")
        )
    )
    multi_component_buckets = stage(
        labelled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", "count").alias("main"),
            F.sum("count").alias("size"),
            F.ceil((F.sum("count") - F.max("count")) / cell_size).alias("rows"),
            F.ceil(F.sum("count") / cell_size).alias("columns"),
        )
        .filter(F.col("rows") > 0)
    )
    members = salted_join(
        labelled, multi_component_buckets, ["bucket"], ["node"], weight="size"
    )

    def build_join_side(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        return (
            df.groupBy(
                "bucket", f"{other_axis}s", _cell_id(F.col(f"{axis}s")).alias(axis)
            )
            .agg(F.collect_list("node").alias(f"{axis}_nodes"))
            .withColumn(
                other_axis, F.explode(F.sequence(F.lit(0), F.col(f"{other_axis}s") - 1))
            )
        )

    remaining_members = members.filter(F.col("root") != F.col("main"))
    return (
        build_join_side(remaining_members, "row", "column")
        .join(
            build_join_side(members, "column", "row").hint("merge"),
            ["bucket", "row", "column"],
        )
        .select(F.sort_array(F.array_union("row_nodes", "column_nodes")).alias("nodes"))
    )


def find_spanning_links(
    nodes: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Link each node in a cell to the first node of its component in the similarity graph.

    `is_similar` takes an index and an array of candidate indices, and returns a boolean mask of
    the similar candidates. Visited nodes are not compared with each other.
    """
    unvisited = np.arange(len(nodes))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            mask = is_similar(frontier.pop(), unvisited)
            neighbours, unvisited = unvisited[mask], unvisited[~mask]
            frontier.extend(neighbours)
            yield from ((node, nodes[root]) for node in nodes[neighbours])


def links_to_batches(links: Iterable[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Convert links to Arrow record batches matching `LINK_SCHEMA`."""
    links = iter(links)
    while batch := list(islice(links, 65_536)):
        yield pa.record_batch(list(np.array(batch, np.int64).T), ["node", "other"])
