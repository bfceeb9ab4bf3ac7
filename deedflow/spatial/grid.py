"""SQL expression builders for square grids, which turn proximity and containment queries into equi-joins."""

# Cells at level n are 4^n wide. The finest level, about 25 metres, is also used for all smaller shapes.
_FINEST_LEVEL = -6


def level_for_width(width: str) -> str:
    """Return the finest level whose cells are at least ``width`` wide."""
    return f"int(greatest(ceil(log(4, {width})), {_FINEST_LEVEL}))"


def cell_width(level: str) -> str:
    """Return the cell width at a level. It is a power of two, so dividing by it is exact."""
    return f"pow(4, {level})"


def cell_index(value: str, width: str) -> str:
    """Return the index of the grid row or column that contains a coordinate."""
    return f"floor(({value}) / ({width}))"


def cells(low: str, high: str, width: str) -> str:
    """Return the indices of the grid rows or columns that an interval intersects."""
    return f"sequence({cell_index(low, width)}, {cell_index(high, width)})"


def box_extent(box: str) -> str:
    """Return the length of a bounding box's longer side."""
    return f"greatest({box}.max_x - {box}.min_x, {box}.max_y - {box}.min_y)"


def squared_distance(x: str, y: str, other_x: str, other_y: str) -> str:
    """Return the squared Euclidean distance, ``dx * dx + dy * dy``."""
    return f"(({x} - {other_x}) * ({x} - {other_x}) + ({y} - {other_y}) * ({y} - {other_y}))"


def cells_within_radius(value: str, radius: str) -> str:
    """Return the two grid rows or columns of width ``2 * radius`` that cover ``radius`` around a coordinate.

    The range has a small tolerance, so pairs that are within the radius only after rounding are still found.
    """
    return cells(
        f"{value} - 1.000001d * {radius}",
        f"{value} + 1.000001d * {radius}",
        f"2 * {radius}",
    )
