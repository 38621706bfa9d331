"""Bounds, label point and drawing path of region outlines in well-known binary (WKB)."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from enumera.session import ship_by_value

ship_by_value(__name__)

POLYGON, MULTI_POLYGON = 3, 6  # WKB geometry types
SHAPE = "min_x double, min_y double, max_x double, max_y double, label_x double, label_y double, path string"


def read_rings(data: bytes) -> list[np.ndarray]:
    """All rings of a polygon or multipolygon, each an array of (x, y); ValueError if it is neither."""
    rings: list[np.ndarray] = []

    def read(at: int) -> int:
        order = {0: ">", 1: "<"}.get(data[at])
        if order is None:
            raise ValueError("unknown byte order")
        kind, parts = struct.unpack_from(order + "II", data, at + 1)
        at += 9
        if kind not in (POLYGON, MULTI_POLYGON):
            raise ValueError(f"not a polygon: type {kind}")
        for _ in range(parts):
            if kind == MULTI_POLYGON:
                at = read(at)
                continue
            points, = struct.unpack_from(order + "I", data, at)
            rings.append(np.frombuffer(data, order + "f8", 2 * points, at + 4).reshape(-1, 2))
            at += 4 + 16 * points
        return at

    read(0)
    return [ring for ring in rings if len(ring)]


def inner_point(rings: list[np.ndarray]) -> tuple[float, float] | None:
    """A point inside the outline and outside its holes; None if the outline has no area.

    A horizontal line between two neighbouring heights of corners crosses the
    border at an even number of places, and every second stretch lies inside.
    The widest stretch of the line with most room above and below is taken.
    """
    edges = np.concatenate([np.hstack([ring, np.roll(ring, -1, axis=0)]) for ring in rings])
    heights = np.unique(edges[:, 1])
    for i in np.argsort(-np.diff(heights), kind="stable"):
        y = (heights[i] + heights[i + 1]) / 2
        x1, y1, x2, y2 = edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T
        crossings = np.sort(x1 + (y - y1) * (x2 - x1) / (y2 - y1))
        left, right = crossings[::2], crossings[1::2]
        if len(left) and (right - left).max() > 0:
            widest = int(np.argmax(right - left))
            return float((left[widest] + right[widest]) / 2), float(y)
    return None


def shape_of(data: bytes | None) -> tuple:
    """The fields of ``SHAPE``; all None for a missing, empty or unreadable outline."""
    try:
        rings = read_rings(bytes(data or b""))
    except (ValueError, IndexError, struct.error):
        rings = []
    if not rings or not all(np.isfinite(ring).all() for ring in rings):
        return (None,) * 7
    points = np.concatenate(rings)
    # North is up on a map, but y grows downwards in a drawing.
    path = " ".join("M" + " ".join(f"{x:.5f},{-y:.5f}" for x, y in ring) + "Z" for ring in rings)
    return *points.min(axis=0).tolist(), *points.max(axis=0).tolist(), *(inner_point(rings) or (None, None)), path


def outline_shape(outline: str) -> Column:
    """Struct of an outline's bounds, label point and drawing path."""

    @F.pandas_udf(SHAPE)
    def shapes(outlines: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in SHAPE.split(", ")]
        return pd.DataFrame([shape_of(o) for o in outlines], columns=names)

    return shapes(outline)
