"""Dictionary translation of Arabic place text to English.

The lexicon is an ordered table of (entry_no, term, replacement). Entries are
applied one after another, longest term first (ties by entry_no), each acting
on the previous result with plain substring replacement and no word
boundaries. Sequential replacement is not a single regex alternation: with
entries ``bcd -> X`` then ``ab -> Y``, ``abcd`` becomes ``aX``.

The lexicon is a small dimension table. It is read once, checked against a
size bound, and turned into one column expression, so translating a table is
a projection: no join, no shuffle, and every row translates in its own task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.functions.text import fold_arabic, space_separators, strip_text

# Above this many entries a chain of replace calls would bloat generated code;
# a higher-order aggregate over a literal array is used instead.
CHAIN_LIMIT = 256
# A lexicon is a hand-kept dictionary; far more entries than this means the
# wrong table was passed in.
MAX_TERMS = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Folded terms and replacements in application order."""

    entries: tuple[tuple[str, str], ...]

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        ordered = (lexicon
                   .select(fold_arabic("term").alias("term"), "replacement",
                           F.length("term").alias("n"), "entry_no")
                   .orderBy(F.col("n").desc(), F.col("entry_no").asc())
                   .limit(MAX_TERMS + 1)
                   .collect())
        if len(ordered) > MAX_TERMS:
            raise ValueError(f"lexicon has more than {MAX_TERMS} entries")
        return cls(tuple((r["term"], r["replacement"]) for r in ordered))

    def replace_terms(self, col: Column) -> Column:
        """Apply every entry in order to ``col``."""
        if len(self.entries) <= CHAIN_LIMIT:
            for term, repl in self.entries:
                if term:
                    col = F.replace(col, F.lit(term), F.lit(repl))
            return col
        pairs = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(r).alias("r"))
                          for t, r in self.entries if t])
        return F.aggregate(pairs, col, lambda acc, e: F.replace(acc, e["t"], e["r"]))

    def translate(self, col: Column | str) -> Column:
        """Translate a location: fold, replace terms, then space the separators."""
        c = F.col(col) if isinstance(col, str) else col
        return space_separators(self.replace_terms(fold_arabic(strip_text(c))))
