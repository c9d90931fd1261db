"""Connected components of the document link graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lastword.llm.frames import store
from lastword.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def label_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the materialized edges (`a`, `b`) with its connected `component`.

    A component is identified by one of its nodes. Each task first contracts its partition's edges
    into star graphs to reduce the number of iterations. Joins then merge the stars across
    partitions, regardless of graph size.
    """
    star_edges = edges.mapInArrow(_contract_partition, "a long, b long")
    return store(connected_components(star_edges), "classes")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, buffering about LINKS_PER_TASK edges (16 MB) at a time."""
    edge_chunks, num_buffered = [], 0
    for batch in filter(len, batches):
        edge_chunks.append(np.array([batch["a"], batch["b"]]))
        num_buffered += len(batch)
        if num_buffered >= LINKS_PER_TASK:
            yield _contract_edges(edge_chunks)
            edge_chunks, num_buffered = [], 0
    if edge_chunks:
        yield _contract_edges(edge_chunks)


def _contract_edges(edge_chunks: list[np.ndarray]) -> pa.RecordBatch:
    """Attach each root to its smallest adjacent root and compress paths until no edges remain."""
    nodes, endpoints = np.unique(np.hstack(edge_chunks), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"a": nodes, "b": nodes[roots]})
