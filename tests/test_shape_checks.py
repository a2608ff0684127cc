"""Shapes whose rings change sides at corners, worked out by hand."""

import numpy as np
import pytest

from areaframe.functions.shape_checks import is_valid, problems, problems_of_each, thin_and_check, thin_shape


def ring(*points):
    return np.array([*points, points[0]], float)


SQUARE = ring((0, 0), (4, 0), (4, 4), (0, 4))
CASES = {
    "hole within the shell": ([[SQUARE, ring((1, 1), (1, 2), (2, 2))]], True),
    "hole touching the shell once": ([[SQUARE, ring((0, 2), (2, 3), (2, 1))]], True),
    # the hole leaves through its own corners, which lie on the shell's edge
    "hole leaving its shell at corners": ([[SQUARE, ring((4, 1), (2, 2), (4, 3), (6, 2))]], False),
    "squares sharing one corner": ([[SQUARE], [ring((4, 4), (6, 4), (6, 6), (4, 6))]], True),
    # a diamond whose corners (1, 0) and (3, 0) lie on the square's edge, half of it inside
    "polygons overlapping through corners": ([[SQUARE], [ring((1, 0), (2, 1), (3, 0), (2, -1))]], False),
    # each ring passes through corners of the other
    "polygons crossing at shared corners": ([[ring((0, 0), (2, 0), (4, 0), (2, 3))], [ring((0, 0), (2, 1), (4, 0), (2, -2))]], False),
    "island inside a hole, apart": ([[SQUARE, ring((1, 1), (1, 3), (3, 3), (3, 1))], [ring((1.5, 1.5), (2.5, 1.5), (2, 2))]], True),
}


@pytest.mark.parametrize("name", CASES)
def test_validity(name):
    shape, valid = CASES[name]
    assert is_valid(shape) == valid


def test_shapes_checked_together_do_not_meet():
    # all cases lie at the same place, so edges of different shapes cross
    shapes = [shape for shape, _ in CASES.values()] * 2
    assert [not found for found in problems_of_each(shapes)] == [valid for _, valid in CASES.values()] * 2
    assert problems_of_each(shapes) == [problems(shape) for shape in shapes]


def test_outlines_thinned_together_equal_those_thinned_alone():
    # the second ring's tooth is thin, the third one's is not; the last has only repeated points
    shapes = [[[SQUARE]], [[ring((0, 0), (2, 0.0005), (4, 0), (4, 4), (0, 4))]], [[ring((0, 0), (2, 1), (4, 0), (4, 4), (0, 4))]], [[ring((1, 1), (1, 1), (1, 1), (1, 1))]]]
    together = thin_and_check(shapes, 0.001, [None] * 4)
    assert [len(shape[0][0]) for shape, _ in together] == [5, 5, 6, 5]
    for shape, (thinned, _) in zip(shapes, together):
        assert np.array_equal(thinned[0][0], thin_shape(shape, 0.001)[0][0])
