import random

import pytest

from railtide.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize("task_links", [25, 10_000])
def test_labels_chains_stars_and_pairs_with_min_node_id(spark, task_links):
    nodes = random.Random(1).sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[151:300]),
    ]
    edges += zip(nodes[300::2], nodes[301::2])
    ignored_edges = [(5000, 5000), (None, 5001), (None, None)]
    result_df = connected_components(
        spark.createDataFrame(edges + edges[:9] + ignored_edges, EDGE_SCHEMA),
        task_links,
    )
    assert sorted(result_df.collect()) == sorted(
        find_connected_components(edges).items()
    )
