"""Census jobs: parsing hand-typed counts and carrying population onto zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteselect.functions.geometry import KM_PER_DEGREE
from siteselect.functions.text import activity_level, parse_grouped_int, strip_text
from siteselect.operators.names import Gazetteer
from siteselect.operators.spatial import grid_cell

CENSUS_COLUMNS = ("district", "neighborhood", "population", "activity", "activity_level")


def census_clean(census_raw: DataFrame) -> DataFrame:
    """One parsed row per input row: integer population and ordinal activity."""
    label, level = activity_level("relative_urban_activity")
    return census_raw.select(
        strip_text("kism").alias("district"),
        strip_text("neighborhood").alias("neighborhood"),
        parse_grouped_int("estimated_population").alias("population"),
        label.alias("activity"), level.alias("activity_level"))


def census_shares(census_raw: DataFrame) -> DataFrame:
    """Distinct parsed rows with each row's share of its neighbourhood's people.

    A neighbourhood listed under n districts gives each of its rows
    population / n; a null population contributes 0 but still counts in n.
    """
    rows = census_clean(census_raw).dropDuplicates()
    n = rows.groupBy("neighborhood").agg(F.count_distinct("district").alias("_n"))
    return (rows.join(n, "neighborhood")
            .withColumn("share", F.coalesce(F.col("population"), F.lit(0)).cast("double")
                        / F.col("_n"))
            .drop("_n"))


def census_rollup(census_raw: DataFrame) -> DataFrame:
    """District totals plus one city row, with distinct neighbourhood counts."""
    s = census_shares(census_raw)
    g = (s.rollup("district")
         .agg(F.sum("share").alias("population"),
              F.count_distinct("neighborhood").alias("neighborhoods"),
              F.grouping_id().alias("_g")))
    return g.select(F.when(F.col("_g") == 1, "city").otherwise("district").alias("level"),
                    F.when(F.col("_g") == 0, F.col("district")).alias("district"),
                    "population", "neighborhoods")


def match_zone_names(census_raw: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Each distinct census neighbourhood name resolved to a zone, or left null."""
    names = census_raw.select(F.col("neighborhood").alias("name")).distinct()
    found = gazetteer.resolve(names, "name").select("name", "zone_id", "method", "distance")
    far = gazetteer.nearest_distance(found.where("distance is null and name is not null").select("name"), "name")
    return (found.join(far.withColumnRenamed("distance", "_far"), "name", "left")
            .select("name", "zone_id", "method", F.coalesce("distance", "_far").alias("distance")))


def zone_population(census_raw: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Census people carried onto zones through name matching."""
    s = census_shares(census_raw)
    s = gazetteer.resolve(s, "neighborhood").where(F.col("zone_id").isNotNull())
    return s.groupBy("zone_id").agg(
        F.sum("share").alias("population"), F.count("*").alias("census_rows"))


def population_density(zones: DataFrame, zone_pop: DataFrame) -> DataFrame:
    """People per km² in every zone; zones without census people have 0."""
    return (zones.select("zone_id", "area_km2").join(zone_pop, "zone_id", "left")
            .select("zone_id", F.coalesce("population", F.lit(0.0)).alias("population"),
                    "area_km2", (F.coalesce("population", F.lit(0.0)) / F.col("area_km2"))
                    .alias("density")))


def redistribute_population(pixels_in_zones: DataFrame, zone_pop: DataFrame) -> DataFrame:
    """Share each zone's people among its pixels in proportion to light.

    ``pixels_in_zones`` has pixel_id, zone_id and radiance. Negative and null
    light weigh 0; a zone whose pixels are all dark shares its people equally.
    Zone totals are a grouped aggregate joined back on zone_id, so a zone
    with very many pixels is summed map-side instead of in one window task.
    """
    p = (pixels_in_zones.where(F.col("zone_id").isNotNull())
         .withColumn("_w", F.greatest(F.coalesce("radiance", F.lit(0.0)), F.lit(0.0))))
    totals = p.groupBy("zone_id").agg(F.sum("_w").alias("_tw"), F.count("*").alias("_np"))
    zp = zone_pop.select("zone_id", F.col("population").alias("_zp"))
    share = F.when(F.col("_tw") > 0, F.col("_w") / F.col("_tw")).otherwise(1.0 / F.col("_np"))
    return (p.join(totals, "zone_id").join(zp, "zone_id")
            .select("pixel_id", "zone_id", "lon", "lat", (F.col("_zp") * share).alias("population")))


def population_grid(pixel_pop: DataFrame, lon0: float = 29.80, lat0: float = 31.10,
                    step: float = 0.01) -> DataFrame:
    """Population and density on a regular grid from pixel populations."""
    cx = grid_cell(F.col("lon"), lon0, step)
    cy = grid_cell(F.col("lat"), lat0, step)
    g = pixel_pop.groupBy(cx.alias("cell_x"), cy.alias("cell_y")).agg(
        F.count("*").alias("pixels"), F.sum("population").alias("population"))
    centre_lat = F.lit(lat0) + (F.col("cell_y") + 0.5) * step
    cell_km2 = F.lit(step * step * KM_PER_DEGREE ** 2) * F.cos(F.radians(centre_lat))
    return g.select("cell_x", "cell_y", "pixels", "population",
                    (F.col("population") / cell_km2).alias("density"))


# Whitespace of Python's str.isspace, for the reference SQL below (RE2 syntax).
_SQL_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Reference SQL (DuckDB, tables as views) for census_clean.
CENSUS_CLEAN_SQL = f"""
SELECT regexp_replace(kism, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS district,
       regexp_replace(neighborhood, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS neighborhood,
       CASE WHEN regexp_full_match(replace(regexp_replace(estimated_population,
                 '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), ',', ''), '[0-9]+')
            THEN TRY_CAST(replace(regexp_replace(estimated_population,
                 '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), ',', '') AS BIGINT) END AS population,
       CASE lower(regexp_replace(relative_urban_activity, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'))
            WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High'
            WHEN 'very high' THEN 'Very High' END AS activity,
       CASE lower(regexp_replace(relative_urban_activity, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'))
            WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3
            WHEN 'very high' THEN 4 END AS activity_level
FROM census_raw
"""

# Reference SQL for census_rollup.
CENSUS_ROLLUP_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({CENSUS_CLEAN_SQL})),
     n AS (SELECT neighborhood, count(DISTINCT district) AS n FROM c GROUP BY neighborhood),
     s AS (SELECT c.district, c.neighborhood,
                  CAST(coalesce(c.population, 0) AS DOUBLE) / n.n AS share
           FROM c JOIN n ON c.neighborhood = n.neighborhood)
SELECT CASE WHEN grouping(district) = 1 THEN 'city' ELSE 'district' END AS level,
       district, sum(share) AS population, count(DISTINCT neighborhood) AS neighborhoods
FROM s GROUP BY ROLLUP (district)
"""

# Reference SQL for match_zone_names: every name against every zone key.
MATCH_ZONE_NAMES_SQL = f"""
WITH names AS (SELECT DISTINCT neighborhood AS name FROM census_raw),
     z AS (SELECT zone_id, regexp_replace(lower(zone_name), '{_SQL_WS}|-', '', 'g') AS k FROM zones),
     d AS (SELECT name, zone_id,
                  levenshtein(regexp_replace(lower(name), '{_SQL_WS}|-', '', 'g'), k) AS dist
           FROM names, z),
     b AS (SELECT name, min(dist) AS best FROM d GROUP BY name),
     w AS (SELECT d.name, b.best, count(*) AS n, min(d.zone_id) AS zone_id
           FROM d JOIN b ON d.name = b.name AND d.dist = b.best GROUP BY d.name, b.best)
SELECT name, CASE WHEN best <= 2 AND n = 1 THEN zone_id END AS zone_id,
       CASE WHEN best <= 2 AND n = 1 THEN CASE WHEN best = 0 THEN 'exact' ELSE 'fuzzy' END
            ELSE 'none' END AS method,
       CAST(best AS INTEGER) AS distance
FROM w
"""
