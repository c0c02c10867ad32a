"""Normalising indicators, scoring zones, ranking and recommending.

score = w1·population + w2·light + w3·access − w4·rent − w5·competitors, on
indicators normalised within each business category. The zone and
category table has one row per zone and category, a bounded dimension, and
the weight sets are a handful of scenarios.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INDICATORS = ("population_density", "nightlight", "accessibility", "rent_cost", "competitor_density")
NORMALISED = ("n_population", "n_light", "n_access", "n_rent", "n_competitors")


def normalize_indicators(features: DataFrame, by: str = "category", method: str = "min-max") -> DataFrame:
    """The five indicators on a common scale within each ``by`` group.

    ``min-max`` maps a group's values to 0..1, ``z-score`` to their distance from the mean in
    population standard deviations. A constant indicator becomes 0. The group figures are one
    grouped aggregate joined back, reduced map-side.
    """
    origin, unit = {"min-max": (F.min, lambda c: F.max(c) - F.min(c)), "z-score": (F.avg, F.stddev_pop)}[method]
    stats = features.groupBy(by).agg(
        *[origin(c).alias(f"_from_{c}") for c in INDICATORS],
        *[F.when(F.max(c) != F.min(c), unit(c)).alias(f"_unit_{c}") for c in INDICATORS])
    cols = [F.coalesce((F.col(c) - F.col(f"_from_{c}")) / F.col(f"_unit_{c}"), F.lit(0.0)).alias(n)
            for c, n in zip(INDICATORS, NORMALISED)]
    return features.join(F.broadcast(stats), by).select("zone_id", by, *cols)


def terms(w: list[Column]) -> list[Column]:
    """The five signed score terms for weights w1..w5."""
    return [w[0] * F.col("n_population"), w[1] * F.col("n_light"), w[2] * F.col("n_access"),
            -w[3] * F.col("n_rent"), -w[4] * F.col("n_competitors")]


def score_expr(w: list[Column]) -> Column:
    t = terms(w)
    return t[0] + t[1] + t[2] + t[3] + t[4]


def scenario_weights(weight_sets: DataFrame, scenario: str) -> list[Column]:
    """Weights w1..w5 of one scenario as scalar subqueries."""
    row = weight_sets.where(F.col("scenario_id") == scenario)
    return [row.select(f"w{i}").scalar() for i in range(1, 6)]


def location_score(normalised: DataFrame, weights: list[Column]) -> DataFrame:
    """Score of every zone and category with the given weights, used as stored."""
    return normalised.select("zone_id", "category", score_expr(weights).alias("score"))


def with_rank(scores: DataFrame, by: list[str], out: str = "rank") -> DataFrame:
    """1-based rank by score within ``by``, highest first, ties to the lower zone_id."""
    w = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("zone_id").asc())
    return scores.withColumn(out, F.row_number().over(w))


def rank_zones(scores: DataFrame) -> DataFrame:
    return with_rank(scores, ["category"]).select("category", "zone_id", "score", "rank")


def top_zones(scores: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best (zone, category) pairs across the city.

    A top-k is taken from each partition and merged, so no task sorts the
    whole table.
    """
    best = (scores.orderBy(F.col("score").desc(), F.col("zone_id").asc(), F.col("category").asc())
            .limit(k))
    w = Window.orderBy(F.col("score").desc(), F.col("zone_id").asc(), F.col("category").asc())
    return (best.withColumn("position", F.row_number().over(w))
            .join(zones.select("zone_id", "zone_name"), "zone_id")
            .select("position", "zone_id", "zone_name", "category", "score"))


def score_scenarios(normalised: DataFrame, weight_sets: DataFrame,
                    baseline: str = "baseline") -> DataFrame:
    """Score and rank under every weight scenario, with rank change against the baseline."""
    ws = weight_sets.select("scenario_id", *[f"w{i}" for i in range(1, 6)])
    scored = _scenario_scores(normalised, ws)
    ranked = with_rank(scored, ["scenario_id", "category"])
    base = ranked.where(F.col("scenario_id") == baseline).select(
        "category", "zone_id", F.col("rank").alias("baseline_rank"))
    return (ranked.join(base, ["category", "zone_id"], "left")
            .select("scenario_id", "category", "zone_id", "score", F.col("rank").cast("int"),
                    F.col("baseline_rank").cast("int"),
                    (F.col("baseline_rank") - F.col("rank")).cast("int").alias("rank_change")))


def rank_stability(features: DataFrame, weighted_access: DataFrame, weight_sets: DataFrame, top: int = 10) -> DataFrame:
    """How a zone's rank in its category depends on weights, normalisation and the roads that count.

    Every weight set is applied to both normalisations of two feature tables: ``features`` as it is,
    and with the accessibility of ``weighted_access`` (``zone_id``, ``road_km_per_km2``).
    ``top10_share`` is the share of these settings in which the zone is among the ``top`` best.
    """
    other = features.drop("accessibility").join(
        weighted_access.select("zone_id", F.col("road_km_per_km2").alias("accessibility")), "zone_id")
    settings = [normalize_indicators(f, method=method).withColumn("setting", F.lit(f"{roads}, {method}"))
                for roads, f in (("all roads", features), ("weighted roads", other)) for method in ("min-max", "z-score")]
    ws = weight_sets.select("scenario_id", *[f"w{i}" for i in range(1, 6)])
    scores = _scenario_scores(reduce(DataFrame.unionByName, settings), ws, "setting")
    return (with_rank(scores, ["scenario_id", "setting", "category"]).groupBy("zone_id", "category")
            .agg(F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"), F.avg("rank").alias("mean_rank"),
                 F.avg((F.col("rank") <= top).cast("int")).alias("top10_share")))


def _scenario_scores(normalised: DataFrame, ws: DataFrame, *keep: str) -> DataFrame:
    # The weight sets are a short list of scenarios; each zone row is scored
    # under all of them by exploding an array of the scenarios' weights.
    arr = ws.select(F.collect_list(F.struct("scenario_id", *[f"w{i}" for i in range(1, 6)]))
                    .alias("s")).select("s").scalar()
    e = normalised.select("*", F.explode(arr).alias("_s"))
    w = [F.col(f"_s.w{i}") for i in range(1, 6)]
    return e.select(F.col("_s.scenario_id").alias("scenario_id"), "zone_id", "category", *keep,
                    score_expr(w).alias("score"))


def recommend_zones(features: DataFrame, normalised: DataFrame, weights: list[Column],
                    city_median: Column, k: int = 3) -> DataFrame:
    """The ``k`` best affordable zones per category, with the strongest positive factor."""
    t = terms(weights)
    n = (normalised.select("zone_id", "category", score_expr(weights).alias("score"),
                           t[0].alias("_p"), t[1].alias("_l"), t[2].alias("_a"))
         .join(features.select("zone_id", "category", "rent_cost"), ["zone_id", "category"])
         .where(F.col("rent_cost") <= city_median))
    top = F.greatest("_p", "_l", "_a")
    reason = (F.when((F.col("_p") == 0) & (F.col("_l") == 0) & (F.col("_a") == 0), "none")
              .when(F.col("_p") == top, "population").when(F.col("_l") == top, "light")
              .otherwise("access"))
    ranked = with_rank(n, ["category"]).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int"), "zone_id", "score",
                         reason.alias("reason"))


def recommend_for_requests(requests: DataFrame, features: DataFrame, normalised: DataFrame,
                           weight_sets: DataFrame) -> DataFrame:
    """The best zones for each request, a row of (request_id, category, scenario_id, max_rent, k).

    A zone qualifies if its rent cost is at most ``max_rent``. For each category and scenario the
    zones are sorted once; a request then takes the first ``k`` that qualify, so requests, however
    many, are neither shuffled nor multiplied by the zones.
    """
    ws = weight_sets.select("scenario_id", *[f"w{i}" for i in range(1, 6)])
    best = (_scenario_scores(normalised, ws)
            .join(features.select("zone_id", "category", "rent_cost"), ["zone_id", "category"])
            .groupBy("category", "scenario_id")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("cost"), "zone_id", "rent_cost")))
                 .alias("zones")))
    fit = F.slice(F.filter("zones", lambda z: z["rent_cost"] <= F.col("max_rent")), 1, F.col("k"))
    return (requests.join(best, ["category", "scenario_id"])
            .select("request_id", "category", "scenario_id", F.posexplode(fit).alias("at", "z"))
            .select("request_id", (F.col("at") + 1).alias("rank"), "category", "scenario_id", "z.zone_id",
                    (-F.col("z.cost")).alias("score")))


def zone_report(normalised: DataFrame, zones: DataFrame, weights: list[Column]) -> DataFrame:
    """Rank, score and each indicator's signed contribution per zone and category."""
    t = terms(weights)
    s = normalised.select("zone_id", "category", t[0].alias("pop_term"), t[1].alias("light_term"),
                          t[2].alias("access_term"), t[3].alias("rent_term"),
                          t[4].alias("competitor_term"))
    s = s.withColumn("score", F.col("pop_term") + F.col("light_term") + F.col("access_term")
                     + F.col("rent_term") + F.col("competitor_term"))
    s = with_rank(s, ["category"])
    return (s.join(zones.select("zone_id", "zone_name", "district"), "zone_id")
            .select("category", "zone_id", "zone_name", "district", F.col("rank").cast("int"),
                    "score", "pop_term", "light_term", "access_term", "rent_term",
                    "competitor_term"))


def rank_locations(scores: DataFrame, features: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best zones per category, with name and the rent-imputed flag."""
    r = with_rank(scores, ["category"]).where(F.col("rank") <= k)
    return (r.join(features.select("zone_id", "category", "rent_imputed"), ["zone_id", "category"])
            .join(zones.select("zone_id", "zone_name"), "zone_id")
            .select("category", F.col("rank").cast("int"), "zone_id", "zone_name", "score",
                    "rent_imputed"))
