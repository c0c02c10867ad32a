"""Resolving free-text place names to zones.

Names from different sources disagree in case, spacing, hyphens and vowels
(a census "Semouha" for a zone "Smouha"). Matching works on a key: lower case
with whitespace and hyphens removed.

* ``Gazetteer.resolve``: a name to the zone whose key equals its key, else the
  zone with that alias, else the single zone within a small edit distance;
  ambiguous names stay null.
* ``zone_named_in_text``: the zone whose key occurs inside a longer text
  (a translated address), longest key winning.

Close keys are found without comparing all pairs: two strings that are at most
``n`` edits apart have equal remains after leaving out up to ``n`` characters
of each. So both sides list their remains, and an equality join finds the
candidates. The first characters are enough for that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.functions.text import WS, fold_arabic, name_key

# Characters at the start of a key whose remains are listed.
INDEXED = 12
# Zone keys in a row when a name is compared with all of them.
BLOCK = 10_000


def _remains(key: str, most: int) -> Column:
    """What is left of the start of ``key`` without up to ``most`` of its characters."""
    def shorter(texts: Column) -> Column:
        return F.flatten(F.transform(texts, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.lit(INDEXED))))))

    left = found = F.array(F.substring(key, 1, INDEXED))
    for _ in range(most):
        left = F.array_distinct(shorter(left))
        found = F.concat(found, left)
    return F.array_distinct(found)


@dataclass(frozen=True)
class Gazetteer:
    """Keys of the zones' names, and of their aliases, as tables of ``zone_id`` and ``k``."""

    names: DataFrame
    aliases: DataFrame | None = None

    @classmethod
    def from_zones(cls, zones: DataFrame, name_col: str = "zone_name", aliases: DataFrame | None = None) -> "Gazetteer":
        """``aliases`` has ``alias`` and ``zone_id``: other names of a zone."""
        def keys(table: DataFrame, col: str) -> DataFrame:
            return table.select("zone_id", name_key(col).alias("k")).where("k is not null").distinct()
        return cls(keys(zones, name_col), None if aliases is None else keys(aliases, "alias"))

    def _close(self, keys: DataFrame, max_distance: int) -> DataFrame:
        """``k`` and the zones whose key is at most ``max_distance`` edits away: ``zone_id``, ``d``."""
        zones = self.names.select("zone_id", F.col("k").alias("zone_key"), F.explode(_remains("k", max_distance)).alias("left"))
        found = keys.select("k", F.explode(_remains("k", max_distance)).alias("left")).join(zones, "left").select("k", "zone_id", "zone_key").distinct()
        return found.select("k", "zone_id", F.levenshtein("k", "zone_key").alias("d")).where(F.col("d") <= max_distance)

    def matches(self, keys: DataFrame, max_distance: int = 2) -> DataFrame:
        """``zone_id``, ``method`` and ``distance`` for those of ``keys`` (distinct, ``k``) that come close to a zone."""
        named = keys.join(self.names, "k").select("k", "zone_id", F.lit(0).alias("d"), F.lit("exact").alias("how"))
        rest = keys.join(self.names, "k", "left_anti")
        if self.aliases is not None:
            named = named.union(rest.join(self.aliases, "k").select("k", "zone_id", F.lit(0).alias("d"), F.lit("alias").alias("how")))
            rest = rest.join(self.aliases, "k", "left_anti")
        near = named.union(self._close(rest, max_distance).withColumn("how", F.lit("fuzzy")))
        best = near.groupBy("k", "d", "how").agg(F.min("zone_id").alias("zone_id"), F.count_distinct("zone_id").alias("n"))
        best = best.groupBy("k").agg(F.min_by(F.struct("zone_id", "n", "how", "d"), "d").alias("m"))
        single = F.col("m.n") == 1
        return best.select("k", F.when(single, F.col("m.zone_id")).alias("zone_id"),
                           F.when(single, F.col("m.how")).otherwise("none").alias("method"), F.col("m.d").alias("distance"))

    def resolve(self, df: DataFrame, name: str, prefix: str = "", max_distance: int = 2) -> DataFrame:
        """Add ``zone_id``, ``method`` and ``distance`` (with ``prefix``) for column ``name``.

        method is 'exact' when exactly one zone has the same key, 'alias' when exactly one has such an
        alias, 'fuzzy' when exactly one zone reaches the smallest edit distance and it is at most
        ``max_distance``, else 'none' with a null zone. distance is that smallest distance, null beyond
        ``max_distance``. Each distinct name is looked up once.
        """
        keyed = df.withColumn("_k", name_key(name))
        found = self.matches(keyed.select(F.col("_k").alias("k")).where("k is not null").distinct(), max_distance).select(
            F.col("k").alias("_k"), *[F.col(c).alias(f"_{c}") for c in ("zone_id", "method", "distance")])
        return keyed.join(found, "_k", "left").select(
            *[F.col(f"`{c}`") for c in df.columns], F.col("_zone_id").alias(f"{prefix}zone_id"),
            F.coalesce("_method", F.lit("none")).alias(f"{prefix}method"), F.col("_distance").alias(f"{prefix}distance"))

    def nearest_distance(self, names: DataFrame, name: str) -> DataFrame:
        """``name`` and its smallest edit distance to any zone key, however large.

        For reports on names that match nothing. Each name meets the zone keys in blocks, one row each.
        """
        block = F.pmod(F.xxhash64("k"), F.lit(1 + self.names.count() // BLOCK))
        blocks = self.names.groupBy(block.alias("block")).agg(F.collect_set("k").alias("keys"))
        least = F.array_min(F.transform("keys", lambda k: F.levenshtein(name_key(name), k)))
        return names.select(name).distinct().crossJoin(blocks).select(name, least.alias("d")).groupBy(name).agg(F.min("d").alias("distance"))


def spelling_key(text: Column | str) -> Column:
    """The key of a place name in any spelling: ``name_key`` with Arabic letter variants folded."""
    return F.regexp_replace(fold_arabic(F.lower(F.col(text) if isinstance(text, str) else text)), f"{WS}|-", "")


def spellings(zones: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``k`` and ``zone_id`` for every known spelling of a zone: English, Arabic, and terms translated to it."""
    english = zones.select(spelling_key("zone_name").alias("k"), "zone_id")
    terms = lexicon.select(spelling_key("replacement").alias("k"), spelling_key("term").alias("term"))
    return (english.union(zones.select(spelling_key("zone_name_ar"), "zone_id"))
            .union(terms.join(english, "k").select("term", "zone_id")).where("k <> ''").distinct())


def zone_named_in_text(texts: DataFrame, text_col: str, zones: DataFrame,
                       out: str = "zone_id") -> DataFrame:
    """Zone whose key occurs inside the key of ``text_col``, per distinct text.

    Returns (text_col, out). The longest occurring zone key wins; a tie between
    different zones, or no occurrence, gives null. Every substring of a text
    key whose length some zone key has is generated and equi-joined with the
    zone keys, so the work grows with the texts, not with texts times zones.
    """
    zk = (zones.select("zone_id", name_key("zone_name").alias("_zk"))
          .where(F.length("_zk") > 0))
    bounds = zk.agg(F.min(F.length("_zk")).alias("lo"), F.max(F.length("_zk")).alias("hi")).first()
    t = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    if bounds["lo"] is None:
        return t.withColumn(out, F.lit(None).cast("bigint"))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    key = name_key(text_col)
    t = t.withColumn("_tk", key).withColumn("_len", F.length("_tk"))
    subs = (t.withColumn("_l", F.explode(F.sequence(F.lit(lo), F.greatest(
                F.least(F.col("_len"), F.lit(hi)), F.lit(lo)))))
            .where(F.col("_l") <= F.col("_len"))
            .withColumn("_p", F.explode(F.sequence(F.lit(1), F.col("_len") - F.col("_l") + 1)))
            .select(text_col, F.expr("substring(_tk, _p, _l)").alias("_zk"), "_l"))
    hits = subs.join(zk, "_zk").select(text_col, "_l", "zone_id").distinct()
    g = hits.groupBy(text_col).agg(F.max("_l").alias("_ml"),
                                   F.collect_set(F.struct("_l", "zone_id")).alias("_c"))
    top = F.array_distinct(F.transform(F.filter("_c", lambda x: x["_l"] == F.col("_ml")),
                                       lambda x: x["zone_id"]))
    g = g.select(text_col, F.when(F.size(top) == 1, F.get(top, 0)).alias(out))
    return t.select(text_col).join(g, text_col, "left")
