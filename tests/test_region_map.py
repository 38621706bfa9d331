"""Shapes read from outlines, and the drawn map."""

import struct
import xml.etree.ElementTree as ET

from enumera.functions.outlines import read_rings, shape_of
from enumera.plans.biometric import state_biometric
from enumera.plans.jobs import region_map_job

SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
HOLE = [(1, 1), (9, 1), (9, 9), (1, 9), (1, 1)]


def polygon(order: str, *rings) -> bytes:
    out = struct.pack(order + "BII", order == "<", 3, len(rings))
    for ring in rings:
        out += struct.pack(order + "I", len(ring)) + b"".join(struct.pack(order + "dd", *p) for p in ring)
    return out


def test_label_lies_inside_and_outside_holes():
    for order in "<>":
        *bounds, x, y, path = shape_of(polygon(order, SQUARE, HOLE))
        assert bounds == [0, 0, 10, 10] and path.count("Z") == 2
        assert 0 < x < 10 and 0 < y < 10 and not (1 <= x <= 9 and 1 <= y <= 9)


def test_multipolygon_of_mixed_byte_orders():
    far = [(x + 100, y + 50) for x, y in SQUARE]
    both = struct.pack("<BII", 1, 6, 2) + polygon(">", SQUARE) + polygon("<", far)
    assert len(read_rings(both)) == 2 and shape_of(both)[:4] == (0, 0, 110, 60)


def test_missing_empty_and_damaged_outlines():
    # Deliberately damaged bytes, made up for the test.
    for data in (None, b"", b"\x07abc", polygon("<"), polygon("<", SQUARE)[:-5], struct.pack("<BIdd", 1, 1, 0, 0)):
        assert shape_of(data) == (None,) * 7
    flat = shape_of(polygon("<", [(0, 0), (5, 0), (0, 0)]))
    assert flat[:6] == (0, 0, 5, 0, None, None)


def test_map_labels_every_region_with_a_total(spark, small_dir, tmp_path):
    regions = region_map_job(spark, small_dir, str(tmp_path / "out")).toPandas()
    totals = {r.state_clean.upper(): r.total_biometric for r in state_biometric(spark, small_dir).collect()}
    known = regions.dropna(subset=["total_biometric"])
    assert {n.strip().upper(): t for n, t in zip(known.region_name, known.total_biometric)}.items() <= totals.items()
    assert known.shade.min() == 0 and known.shade.max() == 1
    drawing = ET.fromstring("\n".join(r.value for r in spark.read.option("wholetext", True).text(str(tmp_path / "out/map")).collect()))
    labels = {t.text for t in drawing.iter("{http://www.w3.org/2000/svg}text")}
    assert labels == {f"{n} {int(t)}" for n, t in zip(known.region_name, known.total_biometric)}
