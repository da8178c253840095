"""Uniform grid cells for spatial equi-joins.

A spatial join becomes a hash or sort-merge equi-join on a cell key, followed
by an exact test on each candidate pair (filter and refine, after Patel and
DeWitt's partition-based spatial-merge join). Cells use ``floor`` so every cell
has the same width, including around zero.

A cell is packed into one ``bigint``: the column index in the high bits and
the row index in the low 31 bits, each offset by 2^30 (indexes up to a
billion either way, far beyond any cell size in use). Packing keeps the join
key a single primitive column and lets cell lists use fast array set
operations.

A line is given the cells along its segments, not every cell of its bounding
box: each segment is cut into pieces no longer than a cell and only the cells
of each piece's (grown) box are kept. A long diagonal therefore costs a number
of cells linear in its length, not quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.geometry import fresh

# Guard added to every grown box so rounding in the cell arithmetic cannot lose
# a pair whose distance equals the join radius.
GUARD = 1e-9
_OFFSET = 2**30
_SHIFT = 2**31


def cell_index(v: Column, cell_size: float) -> Column:
    return F.floor(v / F.lit(cell_size)).cast("bigint")


def pack(ix: Column, iy: Column) -> Column:
    return (ix + F.lit(_OFFSET)) * F.lit(_SHIFT) + (iy + F.lit(_OFFSET))


def point_cell(x: Column, y: Column, cell_size: float) -> Column:
    """The one cell holding a point."""
    return pack(cell_index(x, cell_size), cell_index(y, cell_size))


def _size_sql(cell_size: float | str) -> str:
    return f"{cell_size!r}D" if isinstance(cell_size, float) else f"({cell_size})"


def _index_sql(v: str, cell_size: float | str) -> str:
    return f"CAST(floor(({v}) / {_size_sql(cell_size)}) AS BIGINT)"


def _pack_sql(ix: str, iy: str) -> str:
    return f"(({ix}) + {_OFFSET}L) * {_SHIFT}L + (({iy}) + {_OFFSET}L)"


def box_cells_sql(xmin: str, ymin: str, xmax: str, ymax: str, cell_size: float | str, grow: float = 0.0) -> str:
    """Every cell overlapped by a box grown by ``grow`` on each side (SQL text).

    ``cell_size`` is a number, or SQL text for a per-row size.
    """
    g = grow + GUARD if grow > 0 else GUARD
    x0 = _index_sql(f"{xmin} - {g!r}D", cell_size)
    x1 = _index_sql(f"{xmax} + {g!r}D", cell_size)
    y0 = _index_sql(f"{ymin} - {g!r}D", cell_size)
    y1 = _index_sql(f"{ymax} + {g!r}D", cell_size)
    i, j = fresh("ci"), fresh("cj")
    return f"flatten(transform(sequence({x0}, {x1}), {i} -> transform(sequence({y0}, {y1}), {j} -> {_pack_sql(i, j)})))"


def segment_cells_sql(s: str, cell_size: float, grow: float) -> str:
    """Cells within ``grow`` of one segment, found piece by piece (SQL text)."""
    n, k = fresh("n"), fresh("k")
    pieces = f"greatest(1, CAST(ceil(sqrt({s}.l2) / {cell_size!r}D) AS INT))"
    x0 = f"({s}.ax + {k} / {n} * {s}.dx)"
    x1 = f"({s}.ax + ({k} + 1) / {n} * {s}.dx)"
    y0 = f"({s}.ay + {k} / {n} * {s}.dy)"
    y1 = f"({s}.ay + ({k} + 1) / {n} * {s}.dy)"
    cells = box_cells_sql(f"least({x0}, {x1})", f"least({y0}, {y1})", f"greatest({x0}, {x1})", f"greatest({y0}, {y1})", cell_size, grow)
    per_piece = f"flatten(transform(sequence(0, {n} - 1), {k} -> {cells}))"
    # The piece count is bound once through a one-element transform.
    return f"flatten(transform(array({pieces}), {n} -> {per_piece}))"


def line_cells_sql(segs: str, cell_size: float, grow: float) -> str:
    s = fresh("s")
    return f"array_distinct(flatten(transform({segs}, {s} -> {segment_cells_sql(s, cell_size, grow)})))"


def box_cells(xmin: str, ymin: str, xmax: str, ymax: str, cell_size: float | str, grow: float = 0.0) -> Column:
    """Every cell overlapped by a box (given by column names) grown by ``grow``."""
    return F.expr(box_cells_sql(xmin, ymin, xmax, ymax, cell_size, grow))


def segment_cells(seg: str, cell_size: float, grow: float) -> Column:
    """Cells within ``grow`` of the segment in column ``seg``."""
    return F.expr(segment_cells_sql(seg, cell_size, grow))


def line_cells(segs: str, cell_size: float, grow: float) -> Column:
    """Distinct cells within ``grow`` of any segment of the line in column ``segs``."""
    return F.expr(line_cells_sql(segs, cell_size, grow))


def cell_x(key: Column) -> Column:
    return F.floor(key / F.lit(_SHIFT)).cast("bigint") - F.lit(_OFFSET)


def cell_y(key: Column) -> Column:
    return F.pmod(key, F.lit(_SHIFT)).cast("bigint") - F.lit(_OFFSET)


# Zones come in very different sizes, so joins against them use a hierarchy of
# grids: level L has cells ZONE_BASE_CELL * 2**L wide, and each zone sits at the
# lowest level where its (grown) box spans at most two cells each way.
ZONE_BASE_CELL = 0.01


def level_cell_size(level: int) -> float:
    return ZONE_BASE_CELL * (2.0**level)


def zone_level_sql(xmin: str, ymin: str, xmax: str, ymax: str, grow: float = 0.0) -> str:
    """The grid level of a box: the least L whose cell is at least as wide as the box."""
    extent = f"greatest({xmax} - {xmin}, {ymax} - {ymin}) + {2 * grow + 2 * GUARD!r}D"
    return f"CAST(greatest(0, ceil(log2(({extent}) / {ZONE_BASE_CELL!r}D))) AS INT)"


def level_size_sql(level: str) -> str:
    return f"({ZONE_BASE_CELL!r}D * pow(2D, {level}))"
