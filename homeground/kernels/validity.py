"""The simple-features validity rules for multipolygons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from homeground.kernels.arrays import components, dense_ids, run_start_mask
from homeground.kernels.batches import Edges, Shapes, points_equal
from homeground.kernels.segments import (
    signed_areas,
    find_intersections,
    find_edges_below,
    split,
)


def find_validity_errors(shapes: Shapes) -> np.ndarray:
    """Return the first validation error message for each shape, or None if the shape is valid."""
    errors = np.full(shapes.rows, None, object)
    is_valid = np.ones(shapes.rows, bool)
    for message, rings in _iter_rule_violations(shapes, is_valid):
        rows = shapes.row_of_ring[rings]
        errors[rows[is_valid[rows]]] = message
        is_valid[rows] = False
    return errors


def _iter_rule_violations(
    shapes: Shapes, is_valid: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each rule's error message and violating rings. Expensive checks skip rows already marked invalid."""
    polygon_ids = shapes.polygon_of_ring
    row_ids = shapes.row_of_ring
    num_rings = len(shapes.polygon_of_ring)
    first, last = shapes.ring_ends()
    yield "ring is not closed", shapes.ring_of_point[
        first[~points_equal(shapes.points[first], shapes.points[last])]
    ]

    edges = shapes.edges()
    yield "ring has fewer than three distinct points", np.bincount(
        edges.group, minlength=num_rings
    ) < 3

    edge_ids, points, is_crossing = find_intersections(
        edges.regroup(row_ids[edges.group]), is_valid[row_ids[edges.group]]
    )
    yield "edges cross", edges.group[edge_ids[is_crossing]]

    edges, _ = split(edges, edge_ids[~is_crossing], points[~is_crossing])
    edges = edges.take(is_valid[row_ids[edges.group]])
    ring_ids = edges.group
    vertex_ids, _ = dense_ids(row_ids[ring_ids], *edges.start.T)
    touching = np.flatnonzero(_is_duplicate(vertex_ids))
    yield "ring touches itself", ring_ids[
        touching[_is_duplicate(ring_ids[touching], vertex_ids[touching])]
    ]

    _, start, end = edges.flip(edges.backward()).take(touching)
    yield "rings share an edge", ring_ids[
        touching[_is_duplicate(row_ids[ring_ids[touching]], *start.T, *end.T)]
    ]

    edges = edges.flip(
        ((signed_areas(edges, num_rings) > 0) != shapes.is_shell)[ring_ids]
    )
    is_probe = run_start_mask(ring_ids) | _is_duplicate(vertex_ids)
    yield "hole lies outside its shell or inside another hole", _find_misnested_rings(
        edges, is_probe, polygon_ids
    )
    yield "polygons overlap", _find_misnested_rings(edges, is_probe, row_ids)
    yield "interior is disconnected", _find_disconnecting_rings(
        ring_ids[touching],
        dense_ids(polygon_ids[ring_ids[touching]], vertex_ids[touching])[0],
        num_rings,
    )


def _is_duplicate(*keys: np.ndarray) -> np.ndarray:
    ids, _ = dense_ids(*keys)
    return np.bincount(ids)[ids] > 1


def _find_misnested_rings(
    edges: Edges, is_probe: np.ndarray, parent_ids: np.ndarray
) -> np.ndarray:
    """Return rings with a nonzero winding number to the right of a probe edge, counting rings of the same parent."""
    has_siblings = _is_duplicate(parent_ids)[edges.group]
    edges = edges.take(has_siblings)
    probes = np.flatnonzero(is_probe[has_siblings])
    is_backward = edges.backward()
    siblings = edges.regroup(parent_ids[edges.group]).flip(is_backward)
    winding_below = np.zeros(len(probes), np.int64)
    for edge_ids, probe_ids in find_edges_below(siblings, siblings.take(probes)):
        np.add.at(winding_below, probe_ids, np.where(is_backward[edge_ids], -1, 1))
    return edges.group[probes[winding_below != is_backward[probes]]]


def _find_disconnecting_rings(
    ring_ids: np.ndarray, point_ids: np.ndarray, num_rings: int
) -> np.ndarray:
    """Return rings whose component in the ring/touch-point graph has a cycle, which disconnects the interior."""
    labels = components(ring_ids, num_rings + point_ids, num_rings + len(point_ids))
    edge_counts = np.bincount(labels[ring_ids], minlength=len(labels))
    node_counts = np.bincount(labels, minlength=len(labels))
    return ring_ids[(edge_counts >= node_counts)[labels[ring_ids]]]
