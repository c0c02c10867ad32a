"""Per-zone indicators: night light, road access, competition, and the assembled feature table.

Tables keyed by zone have at most one row per zone. The zone table is a
small dimension; Spark broadcasts these per-zone results where their size allows it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.functions.geometry import EARTH_RADIUS_M, KM_PER_DEGREE, centroid_sql, haversine_m, shoelace_area_sql
from siteselect.operators.nearest import nearest_site
from siteselect.operators.spatial import ZoneIndex, without_site_near
from siteselect.plans.features import CATEGORIES
from siteselect.session import stored


@dataclass(frozen=True)
class SiteGrid:
    """Possible sites: the centres of ``columns`` x ``rows`` cells of ``step`` degrees from a south-west corner."""

    lon: float = 29.80
    lat: float = 31.10
    columns: int = 60
    rows: int = 48
    step: float = 0.005

    def centre(self, i, j):
        """Longitude and latitude of the site in column ``i`` and row ``j``, as numbers or columns."""
        return self.lon + (i + 0.5) * self.step, self.lat + (j + 0.5) * self.step

    def sites_within(self, radius_m: float) -> Column:
        """The sites (``i``, ``j``) within ``radius_m`` of the point ``lon``, ``lat``, in order."""
        cells = radius_m / (KM_PER_DEGREE * 1000 * self.step) * 1.01
        wide = cells / F.cos(F.radians(F.least(F.abs("lat") + cells * self.step, F.lit(89.0))))
        column, row = (F.col("lon") - self.lon) / self.step - 0.5, (F.col("lat") - self.lat) / self.step - 0.5
        near = F.flatten(F.transform(F.sequence(F.floor(column - wide), F.ceil(column + wide)), lambda i: F.transform(
            F.sequence(F.floor(row - cells), F.ceil(row + cells)), lambda j: F.struct(i.alias("i"), j.alias("j")))))
        return F.filter(near, lambda s: s["i"].between(0, self.columns - 1) & s["j"].between(0, self.rows - 1)
                        & (haversine_m(F.col("lon"), F.col("lat"), *self.centre(s["i"], s["j"])) <= radius_m))


def pixels_in_zones(pixels: DataFrame, index: ZoneIndex) -> DataFrame:
    """Pixels with the zone containing their centre; outside pixels are dropped."""
    return (index.assign(pixels.select("pixel_id", "lon", "lat", "radiance"))
            .where(F.col("zone_id").isNotNull()))


def zonal_nightlight(zones: DataFrame, located_pixels: DataFrame) -> DataFrame:
    """Pixel counts, total and mean radiance per zone; negative light counts as 0."""
    r = F.when(F.col("radiance").isNotNull(), F.greatest(F.col("radiance"), F.lit(0.0)))
    agg = located_pixels.groupBy("zone_id").agg(
        F.count("*").alias("pixels"), F.count("radiance").alias("valid_pixels"),
        F.sum(r).alias("total_radiance"), F.avg(r).alias("mean_radiance"))
    return (zones.select("zone_id").join(agg, "zone_id", "left")
            .select("zone_id", F.coalesce("pixels", F.lit(0)).cast("bigint").alias("pixels"),
                    F.coalesce("valid_pixels", F.lit(0)).cast("bigint").alias("valid_pixels"),
                    F.coalesce("total_radiance", F.lit(0.0)).alias("total_radiance"),
                    "mean_radiance"))


def located_segments(roads: DataFrame, index: ZoneIndex) -> DataFrame:
    """Road segments with both ends, their great-circle length in km and midpoint zone."""
    s = (roads.where(F.col("lon1").isNotNull() & F.col("lat1").isNotNull()
                     & F.col("lon2").isNotNull() & F.col("lat2").isNotNull())
         .select("segment_id", "highway", "lon1", "lat1", "lon2", "lat2",
                 ((F.col("lon1") + F.col("lon2")) / 2).alias("mlon"),
                 ((F.col("lat1") + F.col("lat2")) / 2).alias("mlat"),
                 (haversine_m(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2"),
                              EARTH_RADIUS_M) / 1000.0).alias("km")))
    return index.assign(s, lon="mlon", lat="mlat")


# How much a kilometre of road counts for access by car; classes that are not listed count 1.
CAR_ACCESS = {"motorway": 3.0, "trunk": 3.0, "primary": 3.0, "secondary": 2.0, "tertiary": 2.0, "footway": 0.0, "track": 0.0}


def class_weight(weights: Mapping[str, float]) -> Column:
    """The weight of a segment's road class; classes not in ``weights``, and null, have 1."""
    weight = F.lit(1.0)
    for highway, w in weights.items():
        weight = F.when(F.col("highway") == highway, w).otherwise(weight)
    return weight


def road_accessibility(zones: DataFrame, segs: DataFrame, weights: Mapping[str, float] = {}) -> DataFrame:
    """Segments, road km and road km per km² in every zone, each km times the weight of its road class."""
    agg = (segs.where(F.col("zone_id").isNotNull()).groupBy("zone_id")
           .agg(F.count("*").alias("segments"), F.sum(F.col("km") * class_weight(weights)).alias("road_km")))
    return (zones.select("zone_id", "area_km2").join(agg, "zone_id", "left")
            .select("zone_id", F.coalesce("segments", F.lit(0)).cast("bigint").alias("segments"),
                    F.coalesce("road_km", F.lit(0.0)).alias("road_km"),
                    (F.coalesce("road_km", F.lit(0.0)) / F.col("area_km2")).alias("road_km_per_km2")))


def road_km_by_class(segs: DataFrame) -> DataFrame:
    """Segments and road km per zone and road class (null class is its own group)."""
    return (segs.where(F.col("zone_id").isNotNull()).groupBy("zone_id", "highway")
            .agg(F.count("*").alias("segments"), F.sum("km").alias("road_km")))


def zone_categories(zones: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Every zone paired with every business category."""
    return zones.select("zone_id", "area_km2", F.explode(
        F.array(*[F.lit(c) for c in categories])).alias("category"))


def competitor_density(zones: DataFrame, pois: DataFrame, density: DataFrame,
                       categories=CATEGORIES) -> DataFrame:
    """Businesses per km² and per 10,000 residents, by zone and category, zeros included."""
    counts = pois.groupBy("zone_id", "category").agg(F.count("*").alias("businesses"))
    pop = density.select("zone_id", "population")
    b = F.coalesce("businesses", F.lit(0)).cast("bigint")
    return (zone_categories(zones, categories)
            .join(counts, ["zone_id", "category"], "left")
            .join(pop, "zone_id", "left")
            .select("zone_id", "category", b.alias("businesses"),
                    (b / F.col("area_km2")).alias("per_km2"),
                    F.when(F.col("population") != 0, b * 10000.0 / F.col("population"))
                    .alias("per_10k_people")))


def service_gaps(pixel_population: DataFrame, pois: DataFrame, radius_m: float = 500.0,
                 categories=CATEGORIES) -> DataFrame:
    """People per zone and category who have no business of that category within ``radius_m``.

    People live at the centres of the light pixels. A category without any business leaves
    everybody unserved. ``unserved_share`` is null in a zone without people.
    """
    every = F.explode(F.array(*[F.lit(c) for c in categories])).alias("category")
    pixels = pixel_population.select("zone_id", "lon", "lat", "population", every)
    unserved = (without_site_near(pixels, pois, "category", radius_m)
                .groupBy("zone_id", "category").agg(F.sum("population").alias("_u")))
    totals = pixel_population.groupBy("zone_id").agg(F.sum("population").alias("population"))
    # The same people added up in another order may differ in the last digit.
    gap = F.least(F.coalesce("_u", F.lit(0.0)), F.col("population"))
    return (totals.select("zone_id", "population", every).join(unserved, ["zone_id", "category"], "left")
            .select("zone_id", "category", "population", gap.alias("unserved"),
                    F.when(F.col("population") != 0, gap / F.col("population")).alias("unserved_share")))


def trade_areas(pixel_population: DataFrame, pois: DataFrame) -> DataFrame:
    """People for whom each business is the nearest of its category, and their mean distance to it.

    Ties go to the lower osmid, then to the element first in code point order. A business without
    customers has no mean distance.
    """
    categories = [r["category"] for r in pois.select("category").distinct().collect()]
    people = stored(pixel_population.groupBy("lon", "lat").agg(F.sum("population").alias("population"))
                    .repartitionByRange("lon", "lat"), "people")
    sites = pois.select("category", "lon", "lat", F.struct("osmid", "element").alias("site"))
    everyone = people.select("*", F.explode(F.array(*map(F.lit, categories)).cast("array<string>")).alias("category"))
    served = (nearest_site(everyone, sites, "category", "site").groupBy("category", "site")
              .agg(F.sum("population").alias("customers"), F.sum(F.col("population") * F.col("distance_m")).alias("metres")))
    return (sites.join(served, ["category", "site"], "left")
            .select("site.element", "site.osmid", "category", F.coalesce("customers", F.lit(0.0)).alias("customers"),
                    F.when(F.col("customers") > 0, F.col("metres") / F.col("customers")).alias("mean_distance_m")))


def plan_branches(pixel_population: DataFrame, pois: DataFrame, steps: int = 10, radius_m: float = 500.0,
                  grid: SiteGrid = SiteGrid(), categories=CATEGORIES) -> DataFrame:
    """Where to open new branches of each category, one after another, to reach most people without one.

    Each step takes the site of ``grid`` with the most people within ``radius_m`` who have no business of the
    category there yet; ties go to the lower column, then the lower row. It ends early when no site reaches
    anyone. People who are reached by the same sites are added up first. There are only so many such groups
    on a grid, so the steps work on a small table, however many pixels there are.
    """
    people = pixel_population.select("lon", "lat", F.col("population").cast("decimal(20,6)").alias("people"),
                                     F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
    groups = stored(without_site_near(people, pois, "category", radius_m)
                    .groupBy("category", grid.sites_within(radius_m).alias("sites")).agg(F.sum("people").alias("people")), "unserved-people")
    left = {r["category"]: r["people"] for r in groups.groupBy("category").agg(F.sum("people").alias("people")).collect()}
    plan = []
    for step in range(1, steps + 1):
        reach = groups.select("category", "people", F.explode("sites").alias("s")).groupBy("category", "s").agg(F.sum("people").alias("people"))
        best = (reach.where("people > 0").groupBy("category")
                .agg(F.max(F.struct("people", (-F.col("s.i")).alias("i"), (-F.col("s.j")).alias("j"))).alias("b")).select("category", "b.*").collect())
        if not best:
            break
        served = F.lit(False)
        for category, gained, i, j in best:
            left[category] -= gained
            plan.append((category, step, *grid.centre(-i, -j), float(gained), float(left[category])))
            served |= (F.col("category") == category) & F.exists("sites", lambda s: (s["i"] == -i) & (s["j"] == -j))
        groups = groups.where(~served)
    return pois.sparkSession.createDataFrame(plan, "category string, step int, lon double, lat double, gained double, unserved_left double")


def build_zone_features(zones: DataFrame, density: DataFrame, light: DataFrame,
                        access: DataFrame, zone_rent: DataFrame, city_median: DataFrame,
                        pois: DataFrame, categories=CATEGORIES) -> DataFrame:
    """The five raw indicators for every zone and category; none is null.

    A zone without usable rent listings takes the city median rent per m²
    and is flagged, so it does not look free.
    """
    counts = pois.groupBy("zone_id", "category").agg(F.count("*").alias("_n"))
    med = city_median.select("city_median").scalar()
    per_zone = (zones.select("zone_id", "area_km2")
                .join(density.select("zone_id", "density"), "zone_id", "left")
                .join(light.select("zone_id", "mean_radiance"), "zone_id", "left")
                .join(access.select("zone_id", "road_km_per_km2"), "zone_id", "left")
                .join(zone_rent.select("zone_id", "median_rent_per_sqm"), "zone_id", "left"))
    per_zone = per_zone.select(
        "zone_id", "area_km2",
        F.coalesce("density", F.lit(0.0)).alias("population_density"),
        F.coalesce("mean_radiance", F.lit(0.0)).alias("nightlight"),
        F.coalesce("road_km_per_km2", F.lit(0.0)).alias("accessibility"),
        F.coalesce("median_rent_per_sqm", med).alias("rent_cost"),
        F.col("median_rent_per_sqm").isNull().alias("rent_imputed"))
    return (per_zone.select("*", F.explode(F.array(*[F.lit(c) for c in categories]))
                            .alias("category"))
            .join(counts, ["zone_id", "category"], "left")
            .select("zone_id", "category", "population_density", "nightlight", "accessibility",
                    "rent_cost", (F.coalesce("_n", F.lit(0)) / F.col("area_km2"))
                    .alias("competitor_density"), "rent_imputed"))


def validate_zone_geometry(zones: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Structural checks of every zone boundary and its stored area."""
    rings = F.flatten(F.col("geom.parts"))
    closed = F.forall(rings, lambda r: (F.size(r) >= 4) & (F.get(r, 0) == F.element_at(r, -1)))
    kind = F.col("geom.kind")
    nparts = F.size("geom.parts")
    kind_ok = (F.when(kind == "Polygon", nparts == 1)
               .when(kind == "MultiPolygon", nparts >= 1).otherwise(F.lit(False)))
    area_deg = F.expr(shoelace_area_sql("geom"))
    c_lat = F.expr(centroid_sql("geom")).lat
    km2 = area_deg * KM_PER_DEGREE ** 2 * F.cos(F.radians(c_lat))
    out = zones.select(
        "zone_id", nparts.cast("int").alias("parts"), F.size(rings).cast("int").alias("rings"),
        F.aggregate(rings, F.lit(0), lambda a, r: a + F.size(r)).cast("int").alias("vertices"),
        F.coalesce(closed, F.lit(False)).alias("closed"), kind_ok.alias("kind_ok"),
        km2.alias("computed_km2"), "area_km2")
    return out.select("zone_id", "parts", "rings", "vertices", "closed", "kind_ok", "computed_km2",
                      (F.abs(F.col("computed_km2") - F.col("area_km2"))
                       <= tolerance * F.col("area_km2")).alias("area_ok"))
