"""Learned weights, high-potential probabilities and business hotspots on MLlib."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from siteselect.functions.geometry import KM_PER_DEGREE
from siteselect.plans.features import CATEGORIES
from siteselect.plans.scoring import NORMALISED, score_expr, with_rank
from siteselect.session import materialize, stored

# Sums in another order move a mean by rounding, which is far less than this.
SAME_PLACE_KM = 1e-9
WEIGHT_TERMS = ("intercept", "w1", "w2", "w3", "w4", "w5")


def training_rows(normalised: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Normalised indicators joined to observed outcomes on zone and category."""
    o = outcomes.dropDuplicates(["zone_id", "category", "period"])
    return normalised.join(o, ["zone_id", "category"])


def learn_weights(normalised: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ordinary least squares fit of the five score weights to success_index.

    Rent and competition enter negated, so the fitted coefficients are the
    score's weights w1..w5 directly; there is no penalty and no bound, and a
    negative weight is reported as it is.
    """
    rows = training_rows(normalised, outcomes).where(F.col("success_index").isNotNull())
    signed = rows.select(
        F.col("success_index").alias("label"),
        F.col("n_population").alias("x1"), F.col("n_light").alias("x2"),
        F.col("n_access").alias("x3"), (-F.col("n_rent")).alias("x4"),
        (-F.col("n_competitors")).alias("x5"))
    data = VectorAssembler(inputCols=["x1", "x2", "x3", "x4", "x5"], outputCol="features").transform(signed)
    model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0,
                             fitIntercept=True, standardization=False).fit(data)
    n = model.summary.numInstances
    values = [float(model.intercept)] + [float(v) for v in model.coefficients]
    spark = normalised.sparkSession
    return spark.createDataFrame(
        [(t, v, int(n)) for t, v in zip(WEIGHT_TERMS, values)],
        "term string, weight double, rows_used bigint")


def score_with_learned_weights(normalised: DataFrame, weights: DataFrame) -> DataFrame:
    """Scores and ranks per category with learned weights (intercept left out)."""
    w = [weights.where(F.col("term") == f"w{i}").select("weight").scalar() for i in range(1, 6)]
    s = normalised.select("category", "zone_id", score_expr(w).alias("score"))
    return with_rank(s, ["category"]).select("category", "zone_id", "score",
                                             F.col("rank").cast("int"))


def _potential_margin(labelled: DataFrame, categories, l2: float) -> Column:
    """Fit the high-potential model to ``labelled`` rows; return the log-odds as a column expression.

    Logistic regression on the five normalised indicators and one indicator
    column per category, with an unpenalised intercept. MLlib's objective is
    mean log-loss + regParam · ½‖w‖², so ``l2``·‖w‖² is regParam = 2·l2.
    """
    terms = [F.col(c) for c in NORMALISED] + [F.when(F.col("category") == c, 1.0).otherwise(0.0) for c in categories]
    names = [f"x{i}" for i in range(len(terms))]
    data = labelled.select(*[t.alias(n) for t, n in zip(terms, names)],
                           F.col("high_potential").cast("double").alias("label"))
    lr = LogisticRegression(regParam=2 * l2, elasticNetParam=0.0, fitIntercept=True,
                            standardization=False, maxIter=500, tol=1e-12, family="binomial")
    model = lr.fit(VectorAssembler(inputCols=names, outputCol="features").transform(data))
    return sum((t * float(w) for t, w in zip(terms, model.coefficients)), F.lit(float(model.intercept)))


def _fit_without_each_district(rows: DataFrame, districts: list[str], terms: list[Column], l2: float) -> dict[str, list[float]]:
    """The high-potential model fitted to all rows but those of a district, for each of ``districts``.

    All models take their Newton steps together. A step is one job, which adds up the gradient and the
    curvature of every model over its rows; only those sums reach the driver.
    """
    n = len(terms)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    penalty = np.diag([0.0] + [2 * l2] * (n - 1))
    models = {d: np.zeros(n) for d in districts}
    moving = set(districts)
    while moving:
        held = F.array(*[F.struct(F.lit(d).alias("d"), F.array(*map(F.lit, models[d].tolist())).alias("w")) for d in sorted(moving)])
        fitted = (rows.select("district", F.col("high_potential").alias("y"), F.array(*terms).alias("x"), F.explode(held).alias("m"))
                  .where(~F.col("district").eqNullSafe(F.col("m.d"))))
        margin = sum((F.col("x")[i] * F.col("m.w")[i] for i in range(1, n)), F.col("m.w")[0])
        fitted = fitted.select("m.d", "x", "y", (1 / (1 + F.exp(-margin))).alias("p"))
        curve = F.col("p") * (1 - F.col("p"))
        sums = fitted.groupBy("d").agg(
            F.count("*").alias("rows"), F.array(*[F.sum(F.col("x")[i] * (F.col("p") - F.col("y"))) for i in range(n)]).alias("g"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j] * curve) for i, j in pairs]).alias("h")).collect()
        for r in sums:
            h = np.zeros((n, n))
            for (i, j), v in zip(pairs, r["h"]):
                h[i, j] = h[j, i] = v / r["rows"]
            step = np.linalg.solve(h + penalty, np.array(r["g"]) / r["rows"] + penalty @ models[r["d"]])
            models[r["d"]] = models[r["d"]] - step
            if np.abs(step).max() < 1e-9:
                moving.remove(r["d"])
    return {d: w.tolist() for d, w in models.items()}


def validate_potential(normalised: DataFrame, outcomes: DataFrame, zones: DataFrame,
                       categories=CATEGORIES, l2: float = 0.005) -> DataFrame:
    """How well the high-potential model does in each district when fitted to all others.

    One row per district with labelled rows: log-loss, the log-loss of always giving the training
    rows' share of positives, and the area under the ROC curve (equal probabilities count half).
    The three are null where the other districts lack one of the labels.
    """
    rows = materialize(training_rows(normalised, outcomes).join(zones.select("zone_id", "district"), "zone_id"))
    label = F.col("high_potential")
    counts = {r["district"]: (r["n"], r["p"]) for r in
              rows.groupBy("district").agg(F.count("*").alias("n"), F.sum(label).alias("p")).collect()}
    total, positive = (sum(c[i] for c in counts.values()) for i in (0, 1))
    shares = {d: (positive - p) / (total - n) for d, (n, p) in counts.items() if 0 < positive - p < total - n}
    terms = [F.lit(1.0), *[F.col(c) for c in NORMALISED], *[(F.col("category") == c).cast("double") for c in categories]]
    models = _fit_without_each_district(rows, list(shares), terms, l2)
    known = rows.sparkSession.createDataFrame([(d, shares[d], w) for d, w in models.items()], "district string, s double, w array<double>")
    margin = sum((t * F.col("w")[i] for i, t in enumerate(terms[1:], 1)), F.col("w")[0])
    scored = rows.join(known, "district", "left").select("district", label.alias("y"), margin.alias("m"), "s")
    of_label = F.when(F.col("y") == 1, F.col("s")).otherwise(1 - F.col("s"))
    levels = scored.groupBy("district", "m").agg(
        F.count("*").alias("n"), F.sum("y").alias("p"), F.sum(-F.log(of_label)).alias("base"),
        F.sum(F.log1p(F.exp(F.when(F.col("y") == 1, -F.col("m")).otherwise(F.col("m"))))).alias("loss"))
    below = Window.partitionBy("district").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    negatives = F.col("n") - F.col("p")
    wins = F.col("p") * (F.coalesce(F.sum(negatives).over(below), F.lit(0)) + negatives / 2)
    pairs = F.sum("p") * F.sum(negatives)
    return (levels.withColumn("wins", F.when(F.col("m").isNotNull(), wins)).groupBy("district")
            .agg(F.sum("n").alias("test_rows"), F.sum("p").cast("long").alias("positives"),
                 (F.sum("loss") / F.sum("n")).alias("log_loss"), (F.sum("base") / F.sum("n")).alias("base_log_loss"),
                 F.when(pairs > 0, F.sum("wins") / pairs).alias("auc")))


def predict_potential(normalised: DataFrame, outcomes: DataFrame,
                      categories=CATEGORIES, l2: float = 0.005) -> DataFrame:
    """Probability that a zone is high-potential for a category."""
    margin = _potential_margin(training_rows(normalised, outcomes), categories, l2)
    labels = outcomes.dropDuplicates(["zone_id", "category", "period"]).select(
        "zone_id", "category", F.col("high_potential").cast("int").alias("label"))
    return (normalised.select("zone_id", "category", (1 / (1 + F.exp(-margin))).alias("probability"))
            .join(labels, ["zone_id", "category"], "left"))


def kmeans_hotspots(pois: DataFrame, k: int = 5, ref_lat: float = 31.22) -> DataFrame:
    """k-means clusters of business locations per category, largest first.

    All categories move together, and businesses at one point are counted once. A round is one job: it
    finds the nearest centre of every point (ties: the lower one) and returns the means, until no centre
    moves. A category starts with the mean of its points. While it has fewer than ``k`` clusters, the
    point furthest from its centre becomes a new one, so ``k`` shrinks to the number of distinct points.
    """
    kx = KM_PER_DEGREE * math.cos(math.radians(ref_lat))
    points = stored(pois.groupBy("category", (F.col("lon") * kx).alias("x"), (F.col("lat") * KM_PER_DEGREE).alias("y"))
                    .agg(F.count("*").alias("n")), "distinct-points")
    centres = {r["category"]: [(r["x"], r["y"])] for r in _cluster_means(points.withColumn("c", F.lit(0)).withColumn("d", F.lit(0.0)))}
    while True:
        found: dict[str, list] = {}
        for r in _cluster_means(_nearest_centre(points, centres)):
            found.setdefault(r["category"], []).append(r)
        moved = False
        for category, clusters in found.items():
            new = [(r["x"], r["y"]) for r in clusters]
            far = max((r["far"] for r in clusters), key=lambda f: f["d"])
            if len(new) < k and far["d"] > SAME_PLACE_KM ** 2:
                new.append((far["x"], far["y"]))
            old, centres[category] = centres[category], new
            moved |= len(old) != len(new) or any(math.dist(a, b) > SAME_PLACE_KM for a, b in zip(old, new))
        if not moved:
            break
    rows = [(category, r["x"] / kx, r["y"] / KM_PER_DEGREE, r["n"]) for category, clusters in found.items() for r in clusters]
    clusters = pois.sparkSession.createDataFrame(rows, "category string, center_lon double, center_lat double, size bigint")
    w = Window.partitionBy("category").orderBy(F.col("size").desc(), F.col("center_lon").asc())
    return clusters.select("category", F.row_number().over(w).cast("int").alias("cluster_id"), "center_lon", "center_lat", "size")


def _nearest_centre(points: DataFrame, centres: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """Add to each point the number ``c`` of its category's nearest centre and the squared distance ``d``."""
    # From an Arrow table Spark knows how small this is. Otherwise it would send all points around instead.
    rows = [{"category": category, "centres": [{"x": x, "y": y} for x, y in places]} for category, places in centres.items()]
    kind = pa.schema([("category", pa.string()), ("centres", pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))])
    table = points.sparkSession.createDataFrame(pa.Table.from_pylist(rows, kind))
    away = F.transform("centres", lambda c, i: F.struct(
        (F.pow(F.col("x") - c["x"], 2) + F.pow(F.col("y") - c["y"], 2)).alias("d"), i.alias("c")))
    return points.join(F.broadcast(table), "category").select("category", "x", "y", "n", F.array_min(away).alias("a")).select("category", "x", "y", "n", "a.*")


def _cluster_means(assigned: DataFrame) -> list[Row]:
    """Size, mean and furthest point of every cluster, in the order of their numbers."""
    mean = [(F.sum(F.col(v) * F.col("n")) / F.sum("n")).alias(v) for v in "xy"]
    clusters = assigned.groupBy("category", "c").agg(F.sum("n").alias("n"), *mean, F.max(F.struct("d", "x", "y")).alias("far"))
    return sorted(clusters.collect(), key=lambda r: (r["category"], r["c"]))
