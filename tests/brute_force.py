"""Brute-force reference implementations of the library's Spark algorithms."""

from collections import Counter
from fractions import Fraction

import numpy as np


def jaccard(left, right) -> Fraction:
    return Fraction(len(set(left) & set(right)), len(set(left) | set(right)))


def connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def pagerank(edges) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


def modularity(edges, community: dict) -> float:
    total = sum(edge[2] for edge in edges)
    internal_weight = 0
    volumes = Counter()
    for src, dst, weight in edges:
        internal_weight += weight * (community[src] == community[dst])
        volumes[community[src]] += weight
        volumes[community[dst]] += weight
    return internal_weight / total - sum(
        (volume / (2 * total)) ** 2 for volume in volumes.values()
    )
