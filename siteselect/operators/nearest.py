"""The nearest site of every point, however far away, without making a row for each point and possible site.

Points and sites are gathered in grid cells. Each cell of points keeps a list of the site cells that may hold
the nearest site of a point in it: no other cell is closer even if its sites lie at the far end. While a list
holds more than a few sites, both sides are split in four and looked at again. At the end each point meets the
short list of single sites of its cell, so rows and shuffles grow with the points and sites, not with their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.functions.geometry import haversine_m
from siteselect.operators.radius import MARGIN_M, METRES_A_DEGREE
from siteselect.session import stored

# Pairs with single sites that a cell of points may have before it is split.
PAIRS = 32
# A level has 2 ** level columns and rows of cells. At the first one, cells are compared with all others.
FIRST_LEVEL, LAST_LEVEL = 3, 40


def nearest_site(points: DataFrame, sites: DataFrame, key: str, site: str) -> DataFrame:
    """The rows of ``points`` with the nearest ``site`` of the same ``key`` and its ``distance_m``.

    Both inputs have ``key``, ``lon`` and ``lat``. Ties go to the lowest ``site``. A point without any site
    of its ``key``, or without a position, gives no row. The points are read several times, so they should be
    stored, best with neighbours together.
    """
    spots = points.where("lon is not null and lat is not null")
    held = stored(sites.where("lon is not null and lat is not null").groupBy(key, "lon", "lat").agg(F.min(site).alias(site)), "distinct-sites")
    box = spots.select("lon", "lat").union(held.select("lon", "lat")).agg(
        F.min("lon"), F.min("lat"), F.greatest(F.max("lon") - F.min("lon"), F.max("lat") - F.min("lat"))).first()
    west, south, width = (v or 0.0 for v in box)
    width = width * 1.001 or 1.0
    cell, around = [key, "_x", "_y"], [key, "_x_in", "_y_in"]

    def placed(table: DataFrame, parts: float | Column) -> DataFrame:
        """The table with the cell of each row, when the whole width has so many parts."""
        return table.withColumns({c: F.floor((F.col(at) - start) / width * parts) for c, at, start in (("_x", "lon", west), ("_y", "lat", south))})

    def cells(table: DataFrame, level: int) -> DataFrame:
        """The cells of a level with the cell of the level before that they lie in."""
        return (placed(table, 2.0 ** level).groupBy(cell).agg(F.count("*").alias("n"))
                .withColumns({f"{c}_in": F.floor(F.col(c) / 2) for c in ("_x", "_y")}))

    def centre(x: Column, y: Column, level: int) -> tuple[Column, Column]:
        return west + (x + 0.5) * (width / 2 ** level), south + (y + 0.5) * (width / 2 ** level)

    def opened(lists: DataFrame, content: DataFrame) -> DataFrame:
        """``_x_in``, ``_y_in``: the cells of ``lists`` with each ``item`` in the site cells near them as the new list."""
        return (lists.select(key, F.col("_x").alias("_x_in"), F.col("_y").alias("_y_in"), F.explode("near").alias("s"))
                .select(*around, F.col("s.x").alias("_x"), F.col("s.y").alias("_y"))
                .join(content, cell).groupBy(around).agg(F.collect_list("item").alias("near")))

    def closest(lists: DataFrame, level: int, place: Callable[[Column], tuple[Column, Column]], slack: float) -> DataFrame:
        """Leaves on each list what is at most ``slack`` metres further from the centre of the cell than the closest."""
        own = centre(F.col("_x"), F.col("_y"), level)
        away = F.transform("near", lambda s: F.struct(haversine_m(*own, *place(s)).alias("m"), s.alias("s")))
        # The list of one limit makes Spark work it out once a row, not again for each entry.
        limit = F.array(F.array_min("away.m") + slack + MARGIN_M)
        within = F.flatten(F.transform(limit, lambda most: F.filter("away", lambda a: a["m"] <= most)))
        return lists.withColumn("away", away).withColumn("near", within["s"])

    item = F.struct(F.col("_x").alias("x"), F.col("_y").alias("y"), "n").alias("item")
    lists = cells(spots, FIRST_LEVEL).join(cells(held, FIRST_LEVEL).groupBy(key).agg(F.collect_list(item).alias("near")), key)
    located, short = spots.withColumn("_level", F.lit(FIRST_LEVEL)), []
    for level in range(FIRST_LEVEL, LAST_LEVEL + 1):
        spread = math.sqrt(2) * width / 2 ** level * METRES_A_DEGREE  # twice as far as a point can be from the centre of its cell
        few = (F.aggregate("near", F.lit(0).cast("long"), lambda n, s: n + s["n"]) <= PAIRS) | F.lit(level == LAST_LEVEL)
        lists = closest(lists, level, lambda s: centre(s["x"], s["y"], level), 2 * spread)
        lists = stored(lists.select(*cell, "near", few.alias("few")), "listed-cells")
        single = placed(held, 2.0 ** level).select(*cell, F.struct("lon", "lat", site).alias("item"))
        found = opened(lists.where("few"), single).withColumnsRenamed({"_x_in": "_x", "_y_in": "_y"})
        short.append(closest(found, level, lambda s: (s["lon"], s["lat"]), spread).select(*cell, F.lit(level).alias("_level"), "near"))
        split = stored(lists.where("not few").select(*cell, F.lit(1).alias("_split")), "split-cells")
        if split.isEmpty():
            break
        located = (placed(located, 2.0 ** level).join(split, cell, "left")
                   .withColumn("_level", F.col("_level") + F.coalesce("_split", F.lit(0))).drop("_split"))
        inner = cells(held, level + 1).select(key, F.col("_x_in").alias("_x"), F.col("_y_in").alias("_y"), item)
        lists = cells(spots, level + 1).join(opened(lists.where("not few"), inner), around)
    best = F.array_min(F.transform("near", lambda s: F.struct(
        haversine_m(F.col("lon"), F.col("lat"), s["lon"], s["lat"]).alias("distance_m"), s[site].alias(site))))
    return (placed(located, F.pow(F.lit(2.0), "_level")).join(reduce(DataFrame.union, short), [*cell, "_level"])
            .withColumn("_best", best).select(*points.columns, f"_best.{site}", "_best.distance_m"))
