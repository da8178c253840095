"""Distance and predicate joins as grid-cell equi-joins.

Spark plans a join on a spatial predicate as a Cartesian product. Here every
spatial join is instead an equi-join on a packed grid-cell key (see
``tarmac.functions.grid``) followed by an exact test on each candidate pair, so
Catalyst plans a sort-merge or broadcast hash join, adaptive execution can split
skewed cells, and the work grows with the number of nearby pairs rather than
with the product of the table sizes.

Each candidate pair is produced exactly once, so no de-duplicating shuffle is
needed after the join:

* a point lives in exactly one cell, so a point paired with anything whose cell
  list is distinct meets it in one cell only;
* when both sides span several cells, a pair is kept only in the smallest cell
  the two cell lists share.

The cell size defaults to four times the join radius (at least 0.002 degree),
which keeps a typical road segment in a handful of cells.

Joins of roads, fixes and nodes always shuffle both sides. Spark guesses the size
of a side from its compressed file, but parsed lines, once per cell, take many
times that, so a side that it takes for small enough to broadcast can fill the
driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import cover, grid
from tarmac.functions import geometry as G
from tarmac.functions.frames import explode_cells, with_columns_once
from tarmac.session import cut_lineage

DEFAULT_MIN_CELL = 0.002


def default_cell_size(radius: float) -> float:
    return max(4.0 * radius, DEFAULT_MIN_CELL)


def _within(d: Column, radius: float, strict: bool) -> Column:
    return d < F.lit(radius) if strict else d <= F.lit(radius)


def _box_near(px: Column, py: Column, radius: float, xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    """Cheap box test run before any exact distance, inside whole-stage codegen."""
    r = F.lit(radius + grid.GUARD)
    return (px >= F.col(xmin) - r) & (px <= F.col(xmax) + r) & (py >= F.col(ymin) - r) & (py <= F.col(ymax) + r)


def _shuffled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` that never sends a side through the driver."""
    return left.hint("merge").join(right.hint("merge"), keys)


def point_cell_join(points: DataFrame, point_cell: Column, others: DataFrame, other_cells: Column) -> DataFrame:
    """Join points (one cell each) with rows spanning a distinct list of cells."""
    left = points.withColumn("_cell", point_cell)
    right = others.withColumn("_cell", explode_cells(F.array_distinct(other_cells)))
    return _shuffled_join(left, right, ["_cell"]).drop("_cell")


def multi_cell_join(left: DataFrame, left_cells: Column, right: DataFrame, right_cells: Column, where: Column) -> DataFrame:
    """Join rows that both span several cells; each pair is kept in its smallest shared cell.

    ``where`` is a cheap test that pairs have to pass before their cells are compared.
    """
    lft = with_columns_once(left, {"_lcells": F.array_distinct(left_cells)}).withColumn("_cell", explode_cells("_lcells"))
    rgt = with_columns_once(right, {"_rcells": F.array_distinct(right_cells)}).withColumn(
        "_cell", explode_cells("_rcells")
    )
    joined = _shuffled_join(lft, rgt, ["_cell"])
    first_shared = F.array_min(F.array_intersect(F.col("_lcells"), F.col("_rcells")))
    return joined.filter(where & (F.col("_cell") == first_shared)).drop("_cell", "_lcells", "_rcells")


def points_near_lines(
    points: DataFrame,
    lines: DataFrame,
    radius: float,
    *,
    strict: bool = False,
    cell_size: float | None = None,
    px: str = "px",
    py: str = "py",
    segs: str = "segs",
    box: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax"),
    dist_col: str = "dist",
    spread_points: bool = False,
) -> DataFrame:
    """Every (point row, line row) pair with point-to-line distance within ``radius``.

    ``points`` carries ``px, py``; ``lines`` carries a segment array and its box.
    Column names of the two sides must not clash. Inclusive by default;
    ``strict`` keeps only pairs strictly closer than ``radius``. Adds ``dist``.

    To meet across the borders of cells, lines are sent to every cell within
    ``radius`` and all pairs of a point stay in one partition, by its ``_cell``,
    which is added. With ``spread_points`` the points are sent there instead,
    which moves less where lines carry many columns and points few.
    """
    c = cell_size or default_cell_size(radius)
    near = _box_near(F.col(px), F.col(py), radius, *box)
    # Only the ends of segments are shuffled; the rest follows from them.
    lines = lines.withColumn("_ends", G.segment_ends(segs))
    if spread_points:
        pairs = multi_cell_join(points, grid.box_cells(px, py, px, py, c, radius), lines, grid.line_cells(segs, c, 0.0), near)
    else:
        left = points.withColumn("_cell", grid.point_cell(F.col(px), F.col(py), c))
        right = lines.withColumn("_cell", explode_cells(grid.line_cells(segs, c, radius)))
        pairs = _shuffled_join(left, right, ["_cell"]).filter(near)
    pairs = pairs.withColumn(segs, G.segments_of_ends("_ends")).drop("_ends")
    pairs = with_columns_once(pairs, {dist_col: G.point_line_distance(px, py, segs)})
    return pairs.filter(_within(F.col(dist_col), radius, strict))


def points_on_lines(
    points: DataFrame,
    lines: DataFrame,
    *,
    cell_size: float = DEFAULT_MIN_CELL,
    px: str = "px",
    py: str = "py",
    segs: str = "segs",
    box: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax"),
) -> DataFrame:
    """Every (point row, line row) pair where the point lies exactly on the line.

    A vertex compares exactly; a point inside a slanted segment must be exactly
    collinear in the given coordinates.
    """
    pairs = point_cell_join(
        points, grid.point_cell(F.col(px), F.col(py), cell_size), lines, grid.line_cells(segs, cell_size, 0.0)
    )
    pairs = pairs.filter(_box_near(F.col(px), F.col(py), 0.0, *box))
    return pairs.filter(G.point_on_line(px, py, segs))


def points_near_points(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    *,
    strict: bool = False,
    cell_size: float | None = None,
    left_xy: tuple[str, str] = ("px", "py"),
    right_points: list[tuple[str, str]] | None = None,
    keys: list[str] | None = None,
    dist_col: str = "dist",
) -> DataFrame:
    """Pairs of a left point and a right row with one or more points within ``radius``.

    ``right_points`` lists the (x, y) columns of the right row's points (for
    example a line's two ends); the distance is to the nearest of them, and a
    right row near the left point through several of its points still pairs
    once. Extra equality ``keys`` restrict pairs to rows sharing those values.
    """
    c = cell_size or default_cell_size(radius)
    right_points = right_points or [("qx", "qy")]
    lx, ly = (F.col(left_xy[0]), F.col(left_xy[1]))
    cells = F.array_distinct(
        F.flatten(
            F.array(*[grid.box_cells(x, y, x, y, c, radius) for x, y in right_points])
        )
    )
    lft = left.withColumn("_cell", grid.point_cell(lx, ly, c))
    rgt = right.withColumn("_cell", explode_cells(cells))
    pairs = _shuffled_join(lft, rgt, ["_cell", *(keys or [])]).drop("_cell")
    dist = F.least(*[G.point_distance(lx, ly, F.col(x), F.col(y)) for x, y in right_points]) if len(
        right_points
    ) > 1 else G.point_distance(lx, ly, F.col(right_points[0][0]), F.col(right_points[0][1]))
    pairs = with_columns_once(pairs, {dist_col: dist})
    return pairs.filter(_within(F.col(dist_col), radius, strict))


def lines_near_lines(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    *,
    cell_size: float | None = None,
    left_segs: str = "segs",
    right_segs: str = "r_segs",
    left_box: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax"),
    right_box: tuple[str, str, str, str] = ("r_xmin", "r_ymin", "r_xmax", "r_ymax"),
    dist_col: str = "dist",
    where: Column | None = None,
) -> DataFrame:
    """Every (left line row, right line row) pair within ``radius`` (inclusive).

    With ``radius = 0`` this is the intersects join: lines sharing at least one
    point. Adds the least line-to-line distance as ``dist``. Only pairs that
    fulfil ``where`` are measured.
    """
    c = cell_size or default_cell_size(radius)
    r = F.lit(radius + grid.GUARD)
    lx0, ly0, lx1, ly1 = (F.col(n) for n in left_box)
    rx0, ry0, rx1, ry1 = (F.col(n) for n in right_box)
    boxes_meet = (lx0 - r <= rx1) & (rx0 <= lx1 + r) & (ly0 - r <= ry1) & (ry0 <= ly1 + r)
    pairs = multi_cell_join(
        left,
        grid.line_cells(left_segs, c, radius),
        right,
        grid.line_cells(right_segs, c, 0.0),
        boxes_meet if where is None else boxes_meet & where,
    )
    if radius == 0:
        pairs = pairs.filter(G.lines_intersect(left_segs, right_segs)).withColumn(
            dist_col, F.lit(0.0)
        )
        return pairs
    pairs = with_columns_once(pairs, {dist_col: G.line_line_distance(left_segs, right_segs)})
    return pairs.filter(F.col(dist_col) <= F.lit(radius))


def _zone_levels(zones: DataFrame, grow: float, prefix: str = "z") -> DataFrame:
    level = grid.zone_level_sql(f"{prefix}_xmin", f"{prefix}_ymin", f"{prefix}_xmax", f"{prefix}_ymax", grow)
    return zones.withColumn(f"{prefix}_level", F.expr(level))


def _levels_in_use(zones: DataFrame, column: str) -> list[int]:
    """The distinct grid levels of a zone table: a handful of small integers, whatever its size."""
    return sorted(r[0] for r in zones.select(column).distinct().collect())


def _zone_cells(prefix: str, grow: float) -> Column:
    size = grid.level_size_sql(f"{prefix}_level")
    return grid.box_cells(f"{prefix}_xmin", f"{prefix}_ymin", f"{prefix}_xmax", f"{prefix}_ymax", size, grow)


def zones_in_cells(zones: DataFrame, reach: float = 0.0) -> DataFrame:
    """Zones (``z_rsegs`` and more), grown by ``reach``, with their cells in ``z_cells``, found once and stored; see ``tarmac.functions.cover``."""
    return cut_lineage(zones.withColumn("z_cells", cover.zone_cells("z_rsegs", reach)))


def inside_levels(zones: DataFrame) -> list[int]:
    """The levels of the cells that lie inside zones: a handful of small integers, whatever the table's size."""
    cells = zones.select(explode_cells("z_cells").alias("_c")).filter("_c[2] = 1")
    return _levels_in_use(cells.select(F.expr("CAST(_c[0] AS INT)").alias("level")), "level")


def by_inside_cells(objects: DataFrame, levels: list[int], box: tuple[str, str, str, str], near: tuple[str, ...] | None = None, reach: float = 0.0) -> DataFrame:
    """``objects`` once per cell (``_key``, ``_cell``) in which a zone may hold all of their box.

    With ``near`` there is one row more each, for zones whose border may come
    close. Only that row has the columns named there; in the others they are null.
    """
    keyed = with_columns_once(objects, {"_level": cover.box_level(*box, reach)})
    keys = [F.struct(F.when(F.col("_level") <= lv, F.lit(2 * lv + 1)).alias("k"), cover.corner_cell(*box[:2], str(lv)).alias("c")) for lv in levels]
    if near is not None:
        keys.append(F.struct((F.col("_level") * 2).alias("k"), cover.corner_cell(*box[:2], "_level").alias("c")))
    if not keys:
        keys = [F.struct(F.lit(None).cast("int").alias("k"), F.lit(None).cast("bigint").alias("c"))]
    rows = keyed.withColumn("_k", explode_cells(F.array(*keys))).filter("_k.k IS NOT NULL")
    kept = [F.when(F.col("_k.k") % 2 == 0, F.col(c)).alias(c) if c in (near or ()) else F.col(c) for c in objects.columns]
    return rows.select(*kept, F.col("_k.k").alias("_key"), F.col("_k.c").alias("_cell"))


def join_zone_cells(keyed: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows from ``by_inside_cells`` with the zones that have their cell. ``z_inside`` says that the cell is inside; ``z_rsegs`` is null then."""
    cells = zones.withColumn("_c", explode_cells("z_cells")).select(
        *[c for c in zones.columns if c not in ("z_rsegs", "z_cells")],
        F.expr("IF(_c[2] = 0, z_rsegs, NULL)").alias("z_rsegs"),
        F.expr("_c[2] = 1").alias("z_inside"),
        F.expr("CAST(2 * _c[0] + _c[2] AS INT)").alias("_key"),
        F.expr("_c[1]").alias("_cell"),
    )
    return _shuffled_join(keyed, cells, ["_key", "_cell"]).drop("_key", "_cell")


def boxes_zones_candidates(objects: DataFrame, zones: DataFrame, box: tuple[str, str, str, str], near: tuple[str, ...] = (), inside: bool = True, reach: float = 0.0) -> DataFrame:
    """(object, zone) pairs that may share a point, each once, for ``zones`` from ``zones_in_cells`` with the same ``reach``.

    Where ``z_inside`` is true, all of the object lies inside the zone, clear of
    its border; ``z_rsegs`` and the columns named in ``near`` are null. Without
    ``inside`` these pairs are left out. The others need an exact test.
    """
    pairs = join_zone_cells(by_inside_cells(objects, inside_levels(zones) if inside else [], box, near, reach), zones)
    g = F.lit(reach + grid.GUARD)
    xmin, ymin, xmax, ymax = (F.col(c) for c in box)
    return pairs.filter(
        (xmin <= F.col("z_xmax") + g) & (F.col("z_xmin") <= xmax + g) & (ymin <= F.col("z_ymax") + g) & (F.col("z_ymin") <= ymax + g)
    )


def lines_zones_candidates(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """(line, zone) pairs whose boxes meet; each pair once.

    A zone takes the cells of its box at its own grid level; a line takes the
    cells along its segments at every level in use. A pair is kept in the first
    of the line's cells at the zone's level that falls inside the zone's cell
    rectangle, which both sides can compute on their own.
    """
    zones = _zone_levels(zones, 0.0)
    levels = _levels_in_use(zones, "z_level")
    keyed_zones = zones.withColumn("_cell", explode_cells(_zone_cells("z", 0.0)))
    per_level = F.array(
        *[
            F.struct(F.lit(lv).alias("lv"), grid.line_cells("segs", grid.level_cell_size(lv), 0.0).alias("cells"))
            for lv in levels
        ]
    )
    lft = (
        lines.withColumn("_k", explode_cells(per_level))
        .select("*", F.col("_k.lv").alias("z_level"), F.col("_k.cells").alias("_lcells"))
        .drop("_k")
    )
    lft = with_columns_once(lft, {"_lcells": F.col("_lcells")}).withColumn("_cell", explode_cells("_lcells"))
    pairs = lft.join(keyed_zones, ["z_level", "_cell"])
    size = F.expr(grid.level_size_sql("z_level"))
    g = F.lit(grid.GUARD)
    zx0 = F.floor((F.col("z_xmin") - g) / size)
    zx1 = F.floor((F.col("z_xmax") + g) / size)
    zy0 = F.floor((F.col("z_ymin") - g) / size)
    zy1 = F.floor((F.col("z_ymax") + g) / size)
    first_in_zone = F.array_min(
        F.filter(
            F.col("_lcells"),
            lambda k: (grid.cell_x(k) >= zx0) & (grid.cell_x(k) <= zx1) & (grid.cell_y(k) >= zy0) & (grid.cell_y(k) <= zy1),
        )
    )
    pairs = pairs.filter(F.col("_cell") == first_in_zone).drop("_cell", "_lcells", "z_level")
    return pairs.filter(
        (F.col("xmin") <= F.col("z_xmax") + g)
        & (F.col("z_xmin") <= F.col("xmax") + g)
        & (F.col("ymin") <= F.col("z_ymax") + g)
        & (F.col("z_ymin") <= F.col("ymax") + g)
    )


def zones_zones_candidates(a: DataFrame, b: DataFrame) -> DataFrame:
    """(zone a, zone b) pairs whose boxes meet; each ordered pair once.

    Every zone takes the cells of its box at its own level and at each coarser
    level in use (at most four per level); a pair meets at the coarser of the
    two zones' levels, and is kept in the smallest cell they share there.
    """
    a = _zone_levels(a, 0.0, "a")
    b = _zone_levels(b, 0.0, "b")
    levels = sorted(set(_levels_in_use(a, "a_level")) | set(_levels_in_use(b, "b_level")))

    def keyed(df: DataFrame, prefix: str) -> DataFrame:
        own = F.col(f"{prefix}_level")
        per_level = F.array(
            *[
                F.struct(
                    F.lit(lv).alias("lv"),
                    F.when(
                        own <= lv,
                        grid.box_cells(
                            f"{prefix}_xmin", f"{prefix}_ymin", f"{prefix}_xmax", f"{prefix}_ymax", grid.level_cell_size(lv)
                        ),
                    ).alias("cells"),
                )
                for lv in levels
            ]
        )
        out = df.withColumn("_k", explode_cells(per_level)).filter(F.col("_k.cells").isNotNull())
        out = out.select("*", F.col("_k.lv").alias("_lv"), F.col(f"_k.cells").alias(f"_{prefix}cells")).drop("_k")
        out = with_columns_once(out, {f"_{prefix}cells": F.col(f"_{prefix}cells")})
        return out.withColumn("_cell", explode_cells(f"_{prefix}cells"))

    pairs = keyed(a, "a").join(keyed(b, "b"), ["_lv", "_cell"])
    pairs = pairs.filter(F.col("_lv") == F.greatest("a_level", "b_level"))
    first_shared = F.array_min(F.array_intersect(F.col("_acells"), F.col("_bcells")))
    pairs = pairs.filter(F.col("_cell") == first_shared).drop("_cell", "_lv", "_acells", "_bcells", "a_level", "b_level")
    g = F.lit(grid.GUARD)
    return pairs.filter(
        (F.col("a_xmin") <= F.col("b_xmax") + g)
        & (F.col("b_xmin") <= F.col("a_xmax") + g)
        & (F.col("a_ymin") <= F.col("b_ymax") + g)
        & (F.col("b_ymin") <= F.col("a_ymax") + g)
    )
