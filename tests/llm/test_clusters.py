"""Test connected components and bucket clustering against a pure Python reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpora import reference_connected_components
from txgate.llm.clusters import (
    LINK_SCHEMA,
    cluster_near_duplicates,
    find_spanning_links,
)
from txgate.llm.components import connected_components
from txgate.sources.workspace import materialize


def test_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *((node, node + 1) for node in range(-20, 20)),
        *((999, leaf) for leaf in range(100, 600)),
        *(tuple(rng.sample(range(1000, 1300), 2)) for _ in range(150)),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame([*edges, *edges, (5000, 5000)], LINK_SCHEMA)
    assert collect_sorted_rows(connected_components(edges_df, materialize)) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("reach", [0, 1, 3, 100])
def test_cell_edges_form_spanning_forest(reach):
    nodes = np.array(random.Random(reach).sample(range(100), 40))
    edges = list(
        find_spanning_links(
            nodes,
            lambda index, candidates: abs(nodes[candidates] - nodes[index]) <= reach,
        )
    )
    similar_pairs = [(a, b) for a in nodes for b in nodes if abs(a - b) <= reach]
    roots = reference_connected_components(nodes, similar_pairs)
    assert reference_connected_components(nodes, edges) == roots
    assert len(edges) == len(nodes) - len(set(roots.values()))


def test_skewed_bucket_is_clustered_with_linear_work_in_bounded_cells(spark):
    nodes = spark.range(3000).selectExpr(
        "id AS node", "array(7L) AS buckets", "1L AS copies", "id AS first"
    )
    cell_sizes = []

    def link_all_nodes(cells):
        cell_sizes.extend(size for (size,) in cells.select(F.size("nodes")).collect())
        return cells.select(
            F.explode("nodes").alias("node"), F.col("nodes")[0].alias("other")
        )

    clusters = cluster_near_duplicates(nodes, link_all_nodes, 50, materialize)
    assert collect_sorted_rows(clusters, "first", "size") == [(0, 3000)] * 3000
    assert max(cell_sizes) < 100 and sum(cell_sizes) < 3100
