"""Which points lie within a radius of each other, without pairing up crowds.

Points are gathered in grid cells about as wide as the radius. Two cells that can't reach each other
are left out, and two whose points all reach each other are taken as a whole. Where the border runs
between two cells their points are compared one by one. If that would be many pairs, both cells are
split in four and looked at again, so a crowd is compared only along the border.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.functions.geometry import EARTH_RADIUS_M, haversine_m
from siteselect.operators.graph import components
from siteselect.session import stored

# Pairs of points that two cells may have before they are split.
PAIRS = 4096
# Cells at the last level are far below a millimetre; what is left there is compared one by one.
LAST_LEVEL = 24
METRES_A_DEGREE = EARTH_RADIUS_M * math.pi / 180
MARGIN_M = 0.001


@dataclass(frozen=True)
class Reach:
    """``near``: pairs of points in reach, as ``k``, ``lon``, ``lat``, ``lon2``, ``lat2``, ``w2``.

    ``whole``: for each level, pairs of cells in which every point reaches every other, as ``k``, ``ax``,
    ``ay``, ``bx``, ``by`` and ``wb``. Both hold each pair in both directions, and a point with itself.
    """

    near: DataFrame
    whole: dict[int, DataFrame]
    width: float

    def cell(self, level: int) -> list[Column]:
        """The cell of a point at a level."""
        return _cell(self.width, level)


def _cell(width: float, level: int) -> list[Column]:
    edge = width / 2 ** level
    return [F.floor(F.col("lon") / edge).alias("x"), F.floor(F.col("lat") / edge).alias("y")]


def within(points: DataFrame, radius_m: float) -> Reach:
    """The reach of distinct ``points`` (``k``, ``lon``, ``lat``, weight ``w``) among those of the same ``k``."""
    width = radius_m / METRES_A_DEGREE * 1.001

    def cells(level: int, side: str) -> DataFrame:
        found = points.groupBy("k", *_cell(width, level)).agg(F.count("*").alias(f"n{side}"), F.sum("w").alias(f"w{side}"))
        return found.withColumnsRenamed({"x": f"{side}x", "y": f"{side}y"})

    # A partner lies in the same band or a neighbouring one, and further off in longitude nearer the poles.
    far = F.least((F.abs("ay") + 2) * width, F.lit(89.0))
    steps = F.ceil(1.01 / F.cos(F.radians(far))).cast("long")
    reached = (cells(0, "a").withColumn("by", F.explode(F.sequence(F.col("ay") - 1, F.col("ay") + 1)))
               .withColumn("bx", F.explode(F.sequence(F.col("ax") - steps, F.col("ax") + steps))))
    pairs = reached.join(cells(0, "b"), ["k", "bx", "by"])
    near, whole = [], {}
    for level in range(LAST_LEVEL + 1):
        edge = width / 2 ** level
        centre = [(F.col(c) + 0.5) * edge for c in ("ax", "ay", "bx", "by")]
        apart, spread = haversine_m(*centre), 2 * edge * METRES_A_DEGREE  # no corner is further from its centre than an edge
        open_ = pairs.where(apart - spread <= radius_m + MARGIN_M)
        if spread < radius_m:
            inside = apart + spread <= radius_m - MARGIN_M
            whole[level] = open_.where(inside).select("k", "ax", "ay", "bx", "by", "wb")
            open_ = open_.where(~inside)
        many = (F.col("na") * F.col("nb") > PAIRS) & F.lit(level < LAST_LEVEL)
        own, other = (points.select("k", *_cell(width, level), "lon", "lat", "w").withColumnsRenamed({"x": f"{s}x", "y": f"{s}y"}) for s in "ab")
        compared = (open_.where(~many).select("k", "ax", "ay", "bx", "by").join(own.drop("w"), ["k", "ax", "ay"])
                    .join(other.withColumnsRenamed({"lon": "lon2", "lat": "lat2", "w": "w2"}), ["k", "bx", "by"]))
        near.append(compared.where(haversine_m(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2")) <= radius_m)
                    .select("k", "lon", "lat", "lon2", "lat2", "w2"))
        crowded = stored(open_.where(many).select("k", "ax", "ay", "bx", "by"), "crowded-cells")
        if crowded.isEmpty():
            break
        halves = F.array(F.lit(0), F.lit(1))
        for c in ("ax", "ay", "bx", "by"):
            crowded = crowded.withColumn("half", F.explode(halves)).withColumn(c, 2 * F.col(c) + F.col("half")).drop("half")
        pairs = stored(crowded.join(cells(level + 1, "a"), ["k", "ax", "ay"]).join(cells(level + 1, "b"), ["k", "bx", "by"]), "split-cells")
    return Reach(reduce(DataFrame.union, near), whole, width)


def neighbour_counts(sites: DataFrame, key: str, radius_m: float) -> DataFrame:
    """For every site, ``competitors``: the other sites of the same ``key`` within ``radius_m``.

    ``sites`` has ``key``, ``lon`` and ``lat`` (and any others, kept). Sites at one point count each other.
    """
    points = stored(sites.where("lon is not null and lat is not null").groupBy(F.col(key).alias("k"), "lon", "lat")
                    .agg(F.count("*").alias("w")), "distinct-points")
    reach = within(points, radius_m)
    counts = [reach.near.groupBy("k", "lon", "lat").agg(F.sum("w2").alias("n"))]
    for level, pairs in reach.whole.items():
        inside = pairs.groupBy("k", F.col("ax").alias("x"), F.col("ay").alias("y")).agg(F.sum("wb").alias("n"))
        counts.append(points.select("k", "lon", "lat", *reach.cell(level)).join(inside, ["k", "x", "y"]).select("k", "lon", "lat", "n"))
    total = reduce(DataFrame.union, counts).groupBy(F.col("k").alias(key), "lon", "lat").agg(F.sum("n").alias("_within"))
    return (sites.join(total, [key, "lon", "lat"], "left")
            .withColumn("competitors", F.coalesce(F.col("_within") - 1, F.lit(0)).cast("bigint")).drop("_within"))


def neighbour_groups(points: DataFrame, radius_m: float) -> DataFrame:
    """``k``, ``lon``, ``lat`` and ``component``: points of one ``k`` that reach each other, through others too."""
    def name(*parts: str | Column) -> Column:
        return F.concat_ws("|", *parts)

    reach = within(points, radius_m)
    edges = [reach.near.select(name("k", "lon", "lat").alias("a"), name("k", "lon2", "lat2").alias("b"))]
    for level, pairs in reach.whole.items():
        depth = F.lit(f"level {level}")
        held = points.select("k", "lon", "lat", *reach.cell(level)).join(pairs.select("k", F.col("ax").alias("x"), F.col("ay").alias("y")).distinct(), ["k", "x", "y"])
        edges += [held.select(name("k", "lon", "lat"), name("k", depth, "x", "y")),
                  pairs.select(name("k", depth, "ax", "ay"), name("k", depth, "bx", "by"))]
    groups = components(reduce(DataFrame.union, edges)).withColumnRenamed("node", "point")
    return (points.select("k", "lon", "lat", name("k", "lon", "lat").alias("point")).join(groups, "point", "left")
            .select("k", "lon", "lat", F.coalesce("component", "point").alias("component")))
