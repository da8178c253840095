"""Areas shared by zones.

Two polygons are cut into level strips at all their vertices and at all points
where their borders cross. Within a strip borders are straight and don't cross,
so the width that both cover changes evenly, and its value halfway up times the
height of the strip is the shared area. Holes need no special care: along a
level line, a polygon lies between each odd and the next even border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import spatial_join as SJ
from tarmac.operators.zones import zone_side

NEGLIGIBLE = 1e-12


def _crossing_levels(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The y at which segments of ``a`` cross segments of ``b``; rows are ax, ay, bx, by."""
    ax, ay, dx, dy = a[:, None, 0], a[:, None, 1], (a[:, 2] - a[:, 0])[:, None], (a[:, 3] - a[:, 1])[:, None]
    ex, ey = b[:, 2] - b[:, 0], b[:, 3] - b[:, 1]
    cross = dx * ey - dy * ex
    with np.errstate(divide="ignore", invalid="ignore"):
        t = ((b[:, 0] - ax) * ey - (b[:, 1] - ay) * ex) / cross
        u = ((b[:, 0] - ax) * dy - (b[:, 1] - ay) * dx) / cross
        met = (cross != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        return (ay + t * dy)[met]


def _borders(segs: np.ndarray, level: float) -> np.ndarray:
    """Where a level line crosses the polygon's borders, from left to right."""
    cut = segs[(segs[:, 1] > level) != (segs[:, 3] > level)]
    return np.sort(cut[:, 0] + (level - cut[:, 1]) * (cut[:, 2] - cut[:, 0]) / (cut[:, 3] - cut[:, 1]))


def _width(borders: np.ndarray) -> float:
    return float((borders[1::2] - borders[::2]).sum())


def _shared_width(a: np.ndarray, b: np.ndarray) -> float:
    low = np.maximum(a[::2, None], b[None, ::2])
    return float(np.maximum(np.minimum(a[1::2, None], b[None, 1::2]) - low, 0).sum())


def shared_area(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """The area in both polygons, and the area of each, from their border segments (rows of ax, ay, bx, by)."""
    levels = np.unique(np.concatenate([a[:, 1], a[:, 3], b[:, 1], b[:, 3], _crossing_levels(a, b)]))
    total = np.zeros(3)
    for low, high in zip(levels, levels[1:]):
        in_a, in_b = _borders(a, (low + high) / 2), _borders(b, (low + high) / 2)
        total += np.array([_shared_width(in_a, in_b), _width(in_a), _width(in_b)]) * (high - low)
    return tuple(total.tolist())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def corners(segs: pa.Array) -> np.ndarray:
        flat = segs.values
        return np.stack([flat.field(c).to_numpy() for c in ("ax", "ay", "bx", "by")], axis=1)

    for batch in batches:
        out = []
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            out.append(shared_area(corners(row.column("a_segs")[0]), corners(row.column("b_segs")[0])))
        areas = np.array(out).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [batch.column("zone_a"), batch.column("zone_b"), *(pa.array(areas[:, i]) for i in range(3))],
            names=["zone_a", "zone_b", "overlap_area", "area_a", "area_b"],
        )


def zone_overlap_area(zones: DataFrame) -> DataFrame:
    """Each two zones that share more than a negligible area, with that area and its share of both."""
    side = zone_side(zones)
    names = {"zone_id": "zone", "z_rsegs": "segs", "z_xmin": "xmin", "z_ymin": "ymin", "z_xmax": "xmax", "z_ymax": "ymax"}
    a, b = (side.select(*[F.col(c).alias(f"zone_{p}" if c == "zone_id" else f"{p}_{n}") for c, n in names.items()]) for p in "ab")
    pairs = SJ.zones_zones_candidates(a, b).filter("zone_a < zone_b").select("zone_a", "zone_b", "a_segs", "b_segs")
    n = int(zones.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    measured = pairs.repartition(n).mapInArrow(_measure, "zone_a long, zone_b long, overlap_area double, area_a double, area_b double")
    share = [(F.col("overlap_area") / F.col(f"area_{p}")).alias(f"share_{p}") for p in "ab"]
    return measured.filter(F.col("overlap_area") > NEGLIGIBLE).select("zone_a", "zone_b", "overlap_area", *share)
