"""Properties of the routines that run inside tasks, on generated input with many ties."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.kernels import distances, graphs, outline, traversal
from tests import brute

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
lattice_points = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=40
)
edge_lists = st.lists(
    st.tuples(st.integers(-9, 9), st.integers(-9, 9), st.integers(1, 3)),
    min_size=1,
    max_size=60,
)


def _make_arrow_table(rows, *names):
    return pa.table(dict(zip(names, zip(*rows))))


@hypothesis_settings
@given(
    st.lists(lattice_points, min_size=1, max_size=5),
    st.integers(1, 6),
    st.integers(1, 30),
)
def test_groups_are_traversed_alike_wherever_batches_end(groups, k, batch_rows):
    groups = [sorted(brute.with_ids(coordinates)) for coordinates in groups]
    rows = [
        (f"set {number}", *point)
        for number, points in enumerate(groups)
        for point in points
    ]
    batches = _make_arrow_table(rows, "name", "point_id", "x", "y").to_batches(
        batch_rows
    )
    found = pa.Table.from_batches(traversal.traverse_groups(batches, k, ["name"], 0))
    expected = [
        pick[0] for points in groups for pick in brute.farthest_first(points, k)
    ]
    assert found["point_id"].to_pylist() == expected


@hypothesis_settings
@given(lattice_points, st.integers(1, 6), st.integers(1, 40))
def test_a_guess_is_unchallenged_only_if_it_is_exact(coordinates, k, n_known):
    points = brute.with_ids(coordinates)
    guess = brute.farthest_first(points[:n_known], k)
    tables = [_make_arrow_table(rows, "point_id", "x", "y") for rows in (points, guess)]
    challengers = traversal.farthest_first_traversal(
        tables[0], k, ["point_id"], tables[1]
    )
    assert (challengers.num_rows == 0) == (guess == brute.farthest_first(points, k))


@hypothesis_settings
@given(edge_lists)
def test_components_are_named_by_their_smallest_node(edges):
    label = {node: node for edge in edges for node in edge[:2]}
    for _ in label:
        for node, other, _ in edges:
            label[node] = label[other] = min(label[node], label[other])
    found = graphs.label_components(
        _make_arrow_table(edges, "node", "other", "weight")
    ).to_pydict()
    assert dict(zip(found["node"], found["component"])) == label


@hypothesis_settings
@given(edge_lists, st.integers(0, 5))
def test_peeling_by_a_queue_equals_peeling_one_by_one(edges, max_support):
    nodes, fallen = {edge[0] for edge in edges}, set()
    for _ in nodes:
        for own in nodes:
            if (
                sum(
                    weight
                    for node, other, weight in edges
                    if node == own and other not in fallen
                )
                <= max_support
            ):
                fallen.add(own)
    with_loops = [*edges, *((own, own, 0) for own in nodes)]
    rows = [
        (*edge, sum(weight for node, _, weight in edges if node == edge[0]))
        for edge in with_loops
    ]
    found = graphs.peel_low_support_nodes(
        _make_arrow_table(rows, "node", "other", "weight", "support"), max_support
    )
    assert set(found["node"].to_pylist()) == fallen


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.floats(-1e9, 1e9), st.floats(-1e9, 1e9)), min_size=1, max_size=40
    ),
    st.integers(1, 9),
)
def test_an_outline_does_not_depend_on_batches(coordinates, batch_rows):
    rows = [(*point, 1, outline.EXACT_LEVEL) for point in brute.with_ids(coordinates)]
    points = _make_arrow_table(rows, "point_id", "x", "y", "weight", "level")
    whole = outline.thin(points, 5)
    assert (
        pa.Table.from_batches(
            outline.downsample_batches(points.to_batches(batch_rows), 5)
        )
        == whole
    )
    assert whole.num_rows <= 5
    assert np.sum(whole["weight"]) == len(rows)


def _make_lattice_points(n_points, n_others, step, origin):
    """Two lists of points with many equal distances, and the matrix of their squared distances."""
    random = np.random.default_rng(0)
    points, others = (
        tuple(origin + step * random.integers(-30, 30, (2, n)))
        for n in (n_points, n_others)
    )
    return (
        points,
        others,
        sum(np.square(own[:, None] - other) for own, other in zip(points, others)),
    )


sizes = pytest.mark.parametrize(
    "n_points, n_others", [(0, 100), (1, 40_000), (3000, 1), (3000, 2000)]
)
parametrize_lattices = pytest.mark.parametrize(
    "step, origin", [(1.0, 0.0), (0.1, 999_999_990.0), (1e-162, 0.0), (0.0, 7.0)]
)


@sizes
@parametrize_lattices
def test_boxes_skip_no_nearest_center_and_keep_the_first_of_a_tie(
    n_points, n_others, step, origin
):
    points, centers, squared = _make_lattice_points(n_points, n_others, step, origin)
    index, least = distances.nearest(points, centers)
    assert np.array_equal(index, squared.argmin(axis=1))
    assert np.array_equal(least, squared.min(axis=1))


@sizes
@parametrize_lattices
def test_boxes_count_every_weight_up_to_the_very_rim(n_points, n_others, step, origin):
    points, others, squared = _make_lattice_points(n_points, n_others, step, origin)
    weights = 2**40 + np.arange(n_others)
    limit = (25 * step) ** 2
    assert np.array_equal(
        distances.sum_weights_within(points, others, weights, limit),
        (squared <= limit) @ weights,
    )


@parametrize_lattices
@pytest.mark.parametrize("n_points, m", [(2, 1), (1500, 10), (1500, 200)])
def test_boxes_skip_no_neighbor_and_no_tie(n_points, m, step, origin):
    points, _, _ = _make_lattice_points(n_points, 1, step, origin)
    squared = sum(np.square(own[:, None] - own) for own in points)
    found = np.full_like(squared, np.inf)
    for rows, others, block in distances.neighbor_blocks(points, m):
        found[np.ix_(rows, others)] = block
    wanted = squared <= np.sort(squared, axis=1)[:, [m]]
    assert np.array_equal(found[wanted], squared[wanted])
