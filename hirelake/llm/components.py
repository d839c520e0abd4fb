"""Find connected components of documents, first contracting edges within bounded-size groups."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.graphs import connected_components
from hirelake.sources.scratch import materialize

GROUP_LINKS = 500_000


def find_connected_components(links: DataFrame, max_edges: int) -> DataFrame:
    """Label each ``doc_id`` in ``links`` with the lowest ID in its connected component.

    ``max_edges`` is an upper bound on the number of ID pairs in ``links``. Edges are hashed into
    groups of about ``GROUP_LINKS``, and each group is contracted locally to star graphs. If there
    are multiple groups, iterative distributed joins then merge their stars.
    """
    num_groups = ceil(max_edges / GROUP_LINKS)
    edges = links.toDF("one", "other")
    components = (
        edges.withColumn(
            "group", F.pmod(F.xxhash64(F.greatest("one", "other")), F.lit(num_groups))
        )
        .groupBy("group")
        .applyInArrow(_contract_to_stars, "doc_id long, component long")
    )
    if num_groups > 1:
        star_edges = components.filter("doc_id != component").toDF("node_a", "node_b")
        components = connected_components(star_edges).toDF("doc_id", "component")
    return materialize(components)


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Union each root with its smallest adjacent root and compress paths until convergence."""
    edges = np.stack((links["one"].to_numpy(), links["other"].to_numpy()))
    doc_ids, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(doc_ids))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"doc_id": doc_ids, "component": doc_ids[parents]})
