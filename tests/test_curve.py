import numpy as np
import pytest

from outskirts.kernels import curve
from outskirts.kernels.distances import coordinates
from outskirts.operators.leaves import LeafIndex
from tests import brute
from tests.brute import make_df, with_ids


@pytest.mark.parametrize("magnitude", [3.0, 1e9])
def test_points_are_annotated_in_z_order(spark, magnitude):
    points = with_ids(np.random.default_rng(0).integers(-30, 31, (1000, 2)) / 10)
    captured_coords = []

    def capture_coordinates(sorted_df, _):
        captured_coords.extend(coordinates(sorted_df.toArrow()))
        return sorted_df

    LeafIndex(make_df(spark, points), 10, magnitude, capture_coordinates)
    x, y = captured_coords
    assert np.array_equal(
        np.lexsort((y, x, curve.z_order_keys((x, y), magnitude))),
        np.arange(len(points)),
    )


@pytest.mark.parametrize("magnitude", [30.0, 1e11])
@pytest.mark.parametrize("rows", [slice(0, 700), slice(555, 1300), slice(1300, None)])
def test_contained_neighborhood_has_no_points_outside_z_order_range(magnitude, rows):
    rng = np.random.default_rng(0)
    points = np.unique(rng.integers(-30, 31, (3000, 2)), axis=0).astype(float)
    points = points[
        np.argsort(curve.z_order_keys(tuple(points.T), magnitude), kind="stable")
    ]
    in_range = points[rows]
    out_of_range = np.delete(points, rows, axis=0)
    radii = rng.integers(1, 5, len(in_range))
    is_contained = curve.is_neighborhood_contained(tuple(in_range.T), radii, magnitude)
    assert is_contained.mean() > 0.5
    assert (brute.squared_distances(in_range, out_of_range).min(axis=1) > radii**2)[
        is_contained
    ].all()
