"""Plain-Python versions of the rules, written straight from their definitions.

Tests compare the Spark jobs with these on small inputs.
"""

from __future__ import annotations

import math
import re


def ring_edges(geom):
    out = []
    for part in geom["parts"]:
        for ring in part:
            for a, b in zip(ring, ring[1:]):
                out.append((a["lon"], a["lat"], b["lon"], b["lat"]))
    return out


def inside(edges, x, y):
    c = 0
    for x1, y1, x2, y2 in edges:
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            c += 1
    return c % 2 == 1


def zone_of(zones, x, y):
    """Lowest zone_id whose geometry contains (x, y) by the even-odd rule."""
    if x is None or y is None:
        return None
    for zid, geom in sorted(zones):
        if inside(ring_edges(geom), x, y):
            return zid
    return None


def centroid(geom):
    kind, parts = geom["kind"], geom["parts"]
    verts = [v for p in parts for r in p for v in r]

    def mean():
        return (sum(v["lon"] for v in verts) / len(verts), sum(v["lat"] for v in verts) / len(verts))

    def line():
        total = lx = ly = 0.0
        for p in parts:
            for r in p:
                for a, b in zip(r, r[1:]):
                    seg = math.hypot(b["lon"] - a["lon"], b["lat"] - a["lat"])
                    total += seg
                    lx += seg * (a["lon"] + b["lon"]) / 2
                    ly += seg * (a["lat"] + b["lat"]) / 2
        return (lx / total, ly / total) if total > 0 else mean()

    if kind == "Point":
        return mean()
    if kind in ("Polygon", "MultiPolygon"):
        w = mx = my = 0.0
        for p in parts:
            for i, r in enumerate(p):
                x0, y0 = r[0]["lon"], r[0]["lat"]
                a = sx = sy = 0.0
                for u, v in zip(r, r[1:]):
                    xa, ya, xb, yb = u["lon"] - x0, u["lat"] - y0, v["lon"] - x0, v["lat"] - y0
                    cr = xa * yb - xb * ya
                    a += cr
                    sx += (xa + xb) * cr
                    sy += (ya + yb) * cr
                if a == 0:
                    continue
                role = 1 if i == 0 else -1
                area = abs(a) / 2
                w += role * area
                mx += role * area * (sx / (3 * a) + x0)
                my += role * area * (sy / (3 * a) + y0)
        if w != 0:
            return (mx / w, my / w)
    return line()


def haversine_m(a, b, radius=6371008.8):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dl = math.radians(b[0] - a[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius * math.asin(min(1.0, math.sqrt(h)))


def segment_distance_m(p, s):
    k = math.cos(math.radians(p[1])) * 111195.0
    ax, ay = (s[0] - p[0]) * k, (s[1] - p[1]) * 111195.0
    bx, by = (s[2] - p[0]) * k, (s[3] - p[1]) * 111195.0
    dx, dy = bx - ax, by - ay
    n = dx * dx + dy * dy
    t = 0.0 if n == 0 else max(0.0, min(1.0, -(ax * dx + ay * dy) / n))
    return math.hypot(ax + t * dx, ay + t * dy)


def rent(value):
    if value is None:
        return None
    t = value.strip()
    if any(m in t for m in ("اتصل", "لمعرفة", "السعر")):
        return None
    d = "".join(ch for ch in t if ch.isdecimal())
    if d and re.fullmatch("[0-9]+", d) and int(d) < 2 ** 63:
        return int(d)
    return None


def name_key(s):
    return re.sub(r"[\s-]", "", s.lower())


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def median(values):
    v = sorted(values)
    n = len(v)
    return (v[(n - 1) // 2] + v[n // 2]) / 2
