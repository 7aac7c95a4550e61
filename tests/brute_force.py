"""Brute-force reference geometry that shares no code or algorithms with the library.

Shapes are nested lists: polygon, ring, point. Areas use vertical slab decomposition, and validity
is checked with exact integer arithmetic on the unrounded doubles.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations, starmap


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def ring(*points):
    return [[float(x), float(y)] for x, y in (*points, points[0])]


def parse_wkt(text):
    assert text.startswith("MULTIPOLYGON ")
    body = re.sub(
        r"([-\d][^ ,()]*) ([-\d][^ ,()]*)",
        r"(\1, \2)",
        text.removeprefix("MULTIPOLYGON "),
    )
    return json.loads(body.replace("EMPTY", "()").replace("(", "[").replace(")", "]"))


def get_rings(shape):
    return [ring_coords for polygon in shape or [] for ring_coords in polygon]


def get_points(shape):
    return [tuple(point) for ring_coords in get_rings(shape) for point in ring_coords]


def get_edges(shape):
    return [
        (tuple(a), tuple(b))
        for ring_coords in get_rings(shape)
        for a, b in pairwise(ring_coords + ring_coords[:1])
        if a != b
    ]


def get_bbox(shape):
    xs, ys = zip(*get_points(shape))
    return min(xs), min(ys), max(xs), max(ys)


def bboxes_intersect(one, other):
    return (
        one[0] <= other[2]
        and other[0] <= one[2]
        and one[1] <= other[3]
        and other[1] <= one[3]
    )


def turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def find_candidate_edge_pairs(edges):
    """Yield pairs of (start, end, ...) edges whose bounding boxes intersect."""
    edges = sorted(edges, key=lambda edge: min(edge[0][0], edge[1][0]))
    for i, current in enumerate(edges):
        right, (bottom, top) = max(current[0][0], current[1][0]), sorted(
            (current[0][1], current[1][1])
        )
        for j in range(i + 1, len(edges)):
            candidate = edges[j]
            if min(candidate[0][0], candidate[1][0]) > right:
                break
            if (
                min(candidate[0][1], candidate[1][1]) <= top
                and max(candidate[0][1], candidate[1][1]) >= bottom
            ):
                yield current, candidate


def compute_overlay_area(shapes, predicate):
    """Return the area of the region where `predicate` holds for the set of indices of the covering shapes."""
    edges = [
        (min(a, b), max(a, b), n)
        for n, shape in enumerate(shapes)
        for a, b in get_edges(shape)
        if a[0] != b[0]
    ]
    slab_bounds = {point[0] for edge in edges for point in edge[:2]}
    for (a, b, _), (c, d, _) in find_candidate_edge_pairs(edges):
        if turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0:
            slab_bounds.add(
                a[0] + (b[0] - a[0]) * turn(c, d, a) / (turn(c, d, a) - turn(c, d, b))
            )
    pending, active, total = sorted(edges, reverse=True), [], 0.0
    for left, right in pairwise(sorted(slab_bounds)):
        while pending and pending[-1][0][0] <= left:
            active.append(pending.pop())
        active = [edge for edge in active if edge[1][0] >= right]
        x, covering = (left + right) / 2, set()
        heights = sorted(
            (a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0]), n) for a, b, n in active
        )
        for (low, n), (high, _) in pairwise(heights):
            covering ^= {n}
            if predicate(covering):
                total += (high - low) * (right - left)
    return total


def area(shape):
    return compute_overlay_area([shape], bool)


def signed_area(closed_ring):
    return sum(turn(closed_ring[0], a, b) for a, b in pairwise(closed_ring)) / 2


def shared_area(one, other):
    return compute_overlay_area([one, other], lambda covering: len(covering) == 2)


def compute_mismatch_area(result, shapes, predicate):
    """Return the area of the symmetric difference between `result` and the expected region.

    `shapes` and `predicate` define the expected region, as in `compute_overlay_area`.
    """
    result_index = len(shapes)
    return compute_overlay_area(
        [*shapes, result],
        lambda covering: (result_index in covering)
        != bool(predicate(covering - {result_index})),
    )


def contains_point(edges, point):
    """Run an even-odd point-in-polygon test. The point must not lie on an edge."""
    spanning = [
        (min(a, b), max(a, b))
        for a, b in edges
        if (a[0] <= point[0]) != (b[0] <= point[0])
    ]
    return sum(turn(a, b, point) > 0 for a, b in spanning) % 2 == 1


def distance_to_edge(point, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    projection = (
        ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy) / (dx * dx + dy * dy)
        if dx or dy
        else 0
    )
    projection = min(1, max(0, projection))
    return math.hypot(
        point[0] - a[0] - projection * dx, point[1] - a[1] - projection * dy
    )


def distance(one, other):
    """Return the minimum distance between two valid, non-empty shapes."""
    edges = get_edges(one)
    other_edges = get_edges(other)
    if any(contains_point(other_edges, a) for a, _ in edges) or any(
        contains_point(edges, a) for a, _ in other_edges
    ):
        return 0.0
    for (a, b), (c, d) in find_candidate_edge_pairs(edges + other_edges):
        if turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0:
            return 0.0
    directions = ((edges, other_edges), (other_edges, edges))
    return min(
        distance_to_edge(point, *edge)
        for source, target in directions
        for point, _ in source
        for edge in target
    )


def shared_length(one, other):
    """Return the shared boundary length of two valid shapes, tolerating vertices that are rounded intersections."""
    total = 0.0
    tagged_edges = [
        (*edge, n) for n, shape in enumerate((one, other)) for edge in get_edges(shape)
    ]
    for (a, b, n), (c, d, m) in find_candidate_edge_pairs(tagged_edges):
        shared_points = [
            p
            for p in (a, b, c, d)
            if distance_to_edge(p, a, b) + distance_to_edge(p, c, d) < 2e-12
        ]
        if n != m:
            total += max(starmap(math.dist, combinations(shared_points, 2)), default=0)
    return total


def perimeter(shape):
    return sum(math.dist(a, b) for a, b in get_edges(shape))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def is_valid(shape):
    if shape is None or any(
        not ring_coords or ring_coords[0] != ring_coords[-1]
        for ring_coords in get_rings(shape)
    ):
        return False
    rings = {
        (p, r): get_edges(
            [
                [
                    [
                        tuple(int(Fraction(value) * 2**140) for value in point)
                        for point in ring_coords
                    ]
                ]
            ]
        )
        for p, polygon in enumerate(shape)
        for r, ring_coords in enumerate(polygon)
    }
    if any(len(edges) < 3 for edges in rings.values()):
        return False

    touches = set()
    tagged_edges = [
        (a, b, key, n) for key, edges in rings.items() for n, (a, b) in enumerate(edges)
    ]
    for (a, b, key, n), (c, d, other_key, m) in find_candidate_edge_pairs(tagged_edges):
        shared_points = {p for p in (c, d) if _on_edge(p, a, b)} | {
            p for p in (a, b) if _on_edge(p, c, d)
        }
        if len(shared_points) > 1 or (
            turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0
        ):
            return False
        if (
            shared_points
            and key == other_key
            and abs(n - m) not in (1, len(rings[key]) - 1)
        ):
            return False
        if key != other_key:
            touches |= {
                (ring_key, point)
                for ring_key in (key, other_key)
                for point in shared_points
            }

    within = set()
    bboxes = {(p, r): get_bbox([[shape[p][r]]]) for p, r in rings}
    for key, other_key in (
        pair
        for pair in permutations(rings, 2)
        if bboxes_intersect(*map(bboxes.get, pair))
    ):
        split_points = {
            point
            for ring_key, point in touches
            if ring_key == key and (other_key, point) in touches
        }
        inside_flags = {
            contains_point(rings[other_key], point)
            for point in _split_edge_midpoints(
                rings[key] if split_points else rings[key][:1], split_points
            )
        }
        if len(inside_flags) > 1:
            return False
        if inside_flags == {True}:
            within.add((key, other_key))
    for p, r in rings:
        enclosing_rings = {other_key for key, other_key in within if key == (p, r)}
        if r > 0 and {ring_key for ring_key in enclosing_rings if ring_key[0] == p} != {
            (p, 0)
        }:
            return False
        if r == 0 and any(
            sum(ring_key[0] == q for ring_key in enclosing_rings) % 2
            for q, _ in enclosing_rings
        ):
            return False

    graph_edges = [((key[0], 0, key[1]), (key[0], 1, point)) for key, point in touches]
    roots = find_connected_components(
        {node for edge in graph_edges for node in edge}, graph_edges
    )
    return len(graph_edges) == len(roots) - len(set(roots.values()))


def _on_edge(point, a, b):
    return turn(a, b, point) == 0 and min(a, b) <= point <= max(a, b)


def _split_edge_midpoints(edges, split_points):
    for a, b in edges:
        for p, q in pairwise(
            sorted({a, b} | {point for point in split_points if _on_edge(point, a, b)})
        ):
            yield (p[0] + q[0]) // 2, (p[1] + q[1]) // 2


def douglas_peucker_count(shape, tolerance):
    """Count the points retained by standard Douglas-Peucker simplification, with a minimum of four per ring."""

    def count_interior_points(points):
        distances = [
            distance_to_edge(point, points[0], points[-1]) for point in points[1:-1]
        ]
        if not distances or max(distances) <= tolerance:
            return 0
        split = distances.index(max(distances)) + 1
        return (
            1
            + count_interior_points(points[: split + 1])
            + count_interior_points(points[split:])
        )

    return sum(
        max(4, 2 + count_interior_points(ring_coords))
        for ring_coords in get_rings(shape)
    )


def is_simplified_from(simplified, original, tolerance):
    """Check that each ring retains only original vertices, in cyclic order, and drops only those within `tolerance`."""
    if [len(polygon) for polygon in simplified] != [
        len(polygon) for polygon in original
    ]:
        return False
    for after, before in zip(get_rings(simplified), get_rings(original)):
        retained, points = (
            [a for a, _ in get_edges([[ring_coords]])]
            for ring_coords in (after, before)
        )
        if (
            after[0] != after[-1]
            or len(retained) < 3
            or not set(retained) <= set(points)
        ):
            return False
        start = points.index(retained[0])
        points = points[start:] + points[: start + 1]
        retained_indices = [*map(points.index, retained), len(points) - 1]
        distances = [
            distance_to_edge(p, points[i], points[j])
            for i, j in pairwise(retained_indices)
            for p in points[i:j]
        ]
        if retained_indices != sorted(retained_indices) or max(distances) > tolerance:
            return False
    return True


def assert_simplification_preserves_topology(simplified, originals, tolerance):
    """Assert that each shape is a valid simplification, shared boundaries are preserved and no new overlaps appear."""
    assert set(simplified) == set(originals)
    for key, shape in simplified.items():
        assert is_valid(shape) and is_simplified_from(shape, originals[key], tolerance)
    bboxes = {key: get_bbox(shape) for key, shape in originals.items()}
    for pair in combinations(originals, 2):
        if bboxes_intersect(*map(bboxes.get, pair)):
            before, after = [originals[key] for key in pair], [
                simplified[key] for key in pair
            ]
            common_edges = set.intersection(
                *(set(map(frozenset, get_edges(shape))) for shape in before)
            )
            vertex_degrees = Counter(point for edge in common_edges for point in edge)
            left_points, right_points = (
                set(get_points(shape)) & set(vertex_degrees) for shape in after
            )
            assert (
                left_points
                == right_points
                >= {point for point, degree in vertex_degrees.items() if degree == 1}
            )
            assert shared_area(*after) <= 1e-9 or shared_area(*before) > 0
