"""Partition-local graph operations on Arrow batches of edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def link_to_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges with one from each non-root node to the smallest node in its connected component."""
    if not (batches := list(batches)):
        return
    nodes, left, right = _index_nodes(pa.Table.from_batches(batches))
    root = np.arange(len(nodes))
    while not np.array_equal(left := root[left], right := root[right]):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
    )


def link_in_parts(
    batches: Iterator[pa.RecordBatch], most_links: int
) -> Iterator[pa.RecordBatch]:
    """Apply `link_to_smallest` to successive chunks of at most `most_links` edges to bound memory use."""
    chunk, chunk_size = [], 0
    for batch in batches:
        for start in range(0, len(batch), most_links):
            edges = batch.slice(start, most_links)
            if chunk_size + len(edges) > most_links:
                yield from link_to_smallest(chunk)
                chunk, chunk_size = [], 0
            chunk.append(edges)
            chunk_size += len(edges)
    yield from link_to_smallest(chunk)


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of the first two columns, and each column encoded as indices into them."""
    nodes = pc.unique(pa.chunked_array(edges[0].chunks + edges[1].chunks)).sort()
    return (
        nodes,
        pc.index_in(edges[0], nodes).to_numpy(),
        pc.index_in(edges[1], nodes).to_numpy(),
    )
