"""WKT text to geometry columns, and back, with built-in Spark expressions only.

Geometry is carried as plain Spark types so it survives Parquet and needs no
user-defined type:

    geom: struct<kind: string,
                 rings: array<array<struct<x: double, y: double>>>,
                 xmin, ymin, xmax, ymax: double>

A point is one ring of one vertex, a line is one ring of its vertices, and a
polygon is its shell followed by its holes. Text that does not parse into the
requested kind gives a NULL ``geom``; nothing raises, so one bad row cannot fail
a job over a whole table.

All parsing is regular expressions plus ``split``/``transform``/``try_cast``.
The per-vertex check runs on each split piece, never as one long repeated
regular expression, so lines with thousands of vertices cannot exhaust the JVM
stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One WKT coordinate: optional sign, digits with optional fraction, optional exponent.
NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
# One vertex "x y" in two dimensions, surrounding white space allowed.
VERTEX = rf"^\s*({NUMBER})\s+({NUMBER})\s*$"

POINT_RE = rf"(?i)^POINT\s*\(\s*({NUMBER})\s+({NUMBER})\s*\)$"
LINE_RE = r"(?is)^LINESTRING\s*\((.*)\)$"
POLYGON_RE = r"(?is)^POLYGON\s*\(\s*\((.*)\)\s*\)$"
EMPTY_RE = (
    r"(?i)^(POINT|LINESTRING|POLYGON|MULTIPOINT|MULTILINESTRING|MULTIPOLYGON|GEOMETRYCOLLECTION)"
    r"(\s+(Z|M|ZM))?\s+EMPTY$"
)
MULTI_RE = r"(?is)^(MULTIPOINT|MULTILINESTRING|MULTIPOLYGON)\s*\([-+0-9.eE,()\s]*\)$"
COLLECTION_RE = r"(?is)^GEOMETRYCOLLECTION\s*\(.*\)$"
# A 3-D or measured point/line/polygon: well-formed WKT, but not a 2-D kind we support.
DIMENSIONED_RE = r"(?is)^(POINT|LINESTRING|POLYGON)\s+(Z|M|ZM)\s*\(.*\)$"

GEOM_TYPE = (
    "struct<kind: string, rings: array<array<struct<x: double, y: double>>>, "
    "xmin: double, ymin: double, xmax: double, ymax: double>"
)


def _lit(pattern: str) -> str:
    """A Spark SQL string literal holding ``pattern`` (backslashes and quotes escaped)."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let_sql(value_sql: str, name: str, body_sql: str) -> str:
    """SQL for ``body_sql`` with ``name`` bound to ``value_sql``, which is evaluated once."""
    return f"element_at(transform(array({value_sql}), {name} -> {body_sql}), 1)"


def _trim_sql(col: str) -> str:
    return f"regexp_replace({col}, {_lit(r'^\s+|\s+$')}, '')"


def _finite_sql(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) < CAST('Infinity' AS DOUBLE))"


def _vertices_sql(body: str, var: str) -> str:
    """Array of {x, y} from "x y, x y, ..." text; NULL fields where a piece is not a vertex."""
    vertex = _lit(VERTEX)
    return (
        f"transform(split({body}, ','), {var} -> named_struct("
        f"'x', try_cast(regexp_extract({var}, {vertex}, 1) AS DOUBLE), "
        f"'y', try_cast(regexp_extract({var}, {vertex}, 2) AS DOUBLE)))"
    )


def _all_finite_sql(verts: str, var: str) -> str:
    return f"forall({verts}, {var} -> {_finite_sql(f'{var}.x')} AND {_finite_sql(f'{var}.y')})"


def point_sql(t: str) -> str:
    pat = _lit(POINT_RE)
    xy = (
        f"named_struct('x', try_cast(regexp_extract({t}, {pat}, 1) AS DOUBLE), "
        f"'y', try_cast(regexp_extract({t}, {pat}, 2) AS DOUBLE))"
    )
    finite = f"{_finite_sql('q_.x')} AND {_finite_sql('q_.y')}"
    return f"IF({t} RLIKE {pat}, {let_sql(xy, 'q_', f'IF({finite}, q_, NULL)')}, NULL)"


def line_sql(t: str) -> str:
    pat = _lit(LINE_RE)
    verts = _vertices_sql(f"regexp_extract({t}, {pat}, 1)", "p_")
    checked = let_sql(verts, "vs_", f"IF(size(vs_) >= 2 AND {_all_finite_sql('vs_', 'v_')}, vs_, NULL)")
    return f"IF({t} RLIKE {pat}, {checked}, NULL)"


def polygon_sql(t: str) -> str:
    pat = _lit(POLYGON_RE)
    ring_texts = f"split(regexp_extract({t}, {pat}, 1), {_lit(r'\)\s*,\s*\(')})"
    rings = f"transform({ring_texts}, rt_ -> {_vertices_sql('rt_', 'p_')})"
    ring_ok = (
        "forall(rs_, r_ -> size(r_) >= 4 AND "
        f"{_all_finite_sql('r_', 'v_')} AND "
        "try_element_at(r_, 1).x = try_element_at(r_, -1).x AND try_element_at(r_, 1).y = try_element_at(r_, -1).y)"
    )
    checked = let_sql(rings, "rs_", f"IF({ring_ok}, rs_, NULL)")
    return f"IF({t} RLIKE {pat}, {checked}, NULL)"


def on_trimmed_sql(col: str, body) -> str:
    """SQL for ``body(t)`` with ``t`` bound once to the white-space-trimmed text of column ``col``."""
    return let_sql(_trim_sql(col), "t_", body("t_"))


def _on_trimmed(col: str, body) -> Column:
    return F.expr(on_trimmed_sql(col, body))


def trim_ws(text: Column) -> Column:
    """Strip white space (spaces, tabs, line breaks) from both ends.

    Spark's ``trim`` removes only spaces; WKT exports also carry tabs and
    newlines, which count as white space here.
    """
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def point_struct(col: str) -> Column:
    """struct(x, y) of a usable WKT POINT in column ``col`` (trimmed, two finite coordinates), else NULL."""
    return _on_trimmed(col, point_sql)


def point_xy(col: str) -> tuple[Column, Column]:
    """(x, y) of a usable WKT POINT in column ``col``, else (NULL, NULL)."""
    xy = point_struct(col)
    return (xy["x"], xy["y"])


def line_vertices(col: str) -> Column:
    """Vertex array of a usable WKT LINESTRING in column ``col`` (two or more finite vertices), else NULL."""
    return _on_trimmed(col, line_sql)


def polygon_rings(col: str) -> Column:
    """Rings of a usable WKT POLYGON in column ``col``, else NULL.

    Usable means every ring has at least four finite vertices and ends where it
    starts. Self-crossing rings still parse; see ``operators.zones`` for the
    simplicity check that polygon joins apply on top of this.
    """
    return _on_trimmed(col, polygon_sql)


def _geom_sql(kind: str, rings_sql: str) -> str:
    """A ``geom`` struct from rings SQL (evaluated once), NULL when the rings are NULL."""
    shell = "g_[0]"
    body = (
        f"IF(g_ IS NULL, NULL, named_struct('kind', '{kind}', 'rings', g_, "
        f"'xmin', array_min(transform({shell}, v_ -> v_.x)), 'ymin', array_min(transform({shell}, v_ -> v_.y)), "
        f"'xmax', array_max(transform({shell}, v_ -> v_.x)), 'ymax', array_max(transform({shell}, v_ -> v_.y))))"
    )
    return let_sql(rings_sql, "g_", body)


def parse_point(col: str) -> Column:
    """geom of a usable WKT POINT, else NULL."""
    rings = let_sql(on_trimmed_sql(col, point_sql), "pt_", "IF(pt_ IS NULL, NULL, array(array(pt_)))")
    return F.expr(_geom_sql("point", rings))


def parse_line(col: str) -> Column:
    """geom of a usable WKT LINESTRING, else NULL."""
    rings = let_sql(on_trimmed_sql(col, line_sql), "ln_", "IF(ln_ IS NULL, NULL, array(ln_))")
    return F.expr(_geom_sql("linestring", rings))


def parse_polygon(col: str) -> Column:
    """geom of a usable WKT POLYGON, else NULL."""
    return F.expr(_geom_sql("polygon", on_trimmed_sql(col, polygon_sql)))


def parse_any(col: str) -> Column:
    """geom of a usable 2-D POINT, LINESTRING or POLYGON, whichever the text is."""
    return F.coalesce(parse_point(col), parse_line(col), parse_polygon(col))


def wkt_reason(col: str, expected: str) -> Column:
    """Why a geometry value is or is not usable as ``expected`` kind.

    'null' for NULL; 'valid' when it parses as the expected kind; 'unsupported'
    for well-formed WKT of another kind, EMPTY forms, multi-part kinds and
    collections; 'unparsable' for anything else (empty text, junk, unclosed
    rings, too few vertices, non-finite numbers).
    """
    parsers = {"point": point_struct, "linestring": line_vertices, "polygon": polygon_rings}
    if expected not in parsers:
        raise ValueError(f"expected kind must be one of {sorted(parsers)}")
    text = F.col(col)
    t = trim_ws(text)
    other_kind = F.lit(False)
    for kind, parse in parsers.items():
        if kind != expected:
            other_kind = other_kind | parse(col).isNotNull()
    unsupported = (
        other_kind
        | t.rlike(EMPTY_RE)
        | t.rlike(MULTI_RE)
        | t.rlike(COLLECTION_RE)
        | t.rlike(DIMENSIONED_RE)
    )
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(parsers[expected](col).isNotNull(), F.lit("valid"))
        .when(unsupported, F.lit("unsupported"))
        .otherwise(F.lit("unparsable"))
    )


def _fmt(v: Column) -> Column:
    # Spark renders a double with the shortest digits that read back to the same
    # value, which is what a WKT round trip needs.
    return v.cast("string")


def _ring_text(ring: Column) -> Column:
    return F.array_join(F.transform(ring, lambda v: F.concat_ws(" ", _fmt(v["x"]), _fmt(v["y"]))), ", ")


def to_wkt(geom: Column) -> Column:
    """WKT text of a ``geom`` struct; NULL for NULL."""
    rings = geom["rings"]
    first = F.element_at(rings, 1)
    point = F.concat(
        F.lit("POINT ("),
        _fmt(F.element_at(first, 1)["x"]),
        F.lit(" "),
        _fmt(F.element_at(first, 1)["y"]),
        F.lit(")"),
    )
    line = F.concat(F.lit("LINESTRING ("), _ring_text(first), F.lit(")"))
    poly = F.concat(
        F.lit("POLYGON (("),
        F.array_join(F.transform(rings, _ring_text), "), ("),
        F.lit("))"),
    )
    kind = geom["kind"]
    return (
        F.when(kind == "point", point)
        .when(kind == "linestring", line)
        .when(kind == "polygon", poly)
    )
