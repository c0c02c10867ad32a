"""Column expressions for cleaning scraped text.

Every function takes and returns a ``Column`` and stays inside Spark's JVM
expression engine, so a cleaning step costs no Python round trip per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.isspace`` treats as whitespace: ASCII controls
# 9-13 and 28-31, space, NEL, no-break space, Ogham space, the general
# punctuation spaces, line and paragraph separators, narrow no-break space,
# medium mathematical space and the ideographic space.
WS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Arabic letter folding: alef with hamza above, alef with hamza below and
# alef with madda become a bare alef; alef maqsura becomes ya; ta marbuta
# becomes ha.
ARABIC_FOLD_FROM = "أإآىة"
ARABIC_FOLD_TO = "ااايه"

# Phrases that mark an advert without a price ("call", "to find out",
# "the price"); a rent cell holding any of them has no usable number.
NO_PRICE_MARKERS = ("اتصل", "لمعرفة", "السعر")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_text(col: Column | str) -> Column:
    """Trim Unicode whitespace at both ends; null stays null."""
    return F.regexp_replace(_c(col), f"^{WS}+|{WS}+$", "")


def single_spaces(col: Column | str) -> Column:
    """Turn every run of whitespace, a single tab or no-break space too, into one space, then trim."""
    return strip_text(F.regexp_replace(_c(col), f"{WS}+", " "))


def collapse_whitespace(col: Column | str) -> Column:
    """Turn each run of two or more whitespace characters into one space, then trim.

    A single tab or no-break space inside the text stays as it is.
    """
    return strip_text(F.regexp_replace(_c(col), f"{WS}{{2,}}", " "))


def fold_arabic(col: Column | str) -> Column:
    """Fold alef, alef maqsura and ta marbuta variants, then collapse whitespace."""
    return collapse_whitespace(F.translate(_c(col), ARABIC_FOLD_FROM, ARABIC_FOLD_TO))


def space_separators(col: Column | str) -> Column:
    """Exactly one space on each side of every '/' and '-', then collapse whitespace."""
    c = F.regexp_replace(_c(col), f"{WS}*/{WS}*", " / ")
    c = F.regexp_replace(c, f"{WS}*-{WS}*", " - ")
    return collapse_whitespace(c)


def digits_only(col: Column | str) -> Column:
    """Delete every character that is not a decimal digit of any script."""
    return F.regexp_replace(_c(col), r"\P{Nd}", "")


def ascii_bigint(col: Column | str) -> Column:
    """Non-empty ASCII digits that fit a BIGINT, else null."""
    c = _c(col)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def parse_rent(col: Column | str) -> Column:
    """Monthly rent from a scraped rent cell.

    Trim; null when the text holds a no-price marker anywhere; otherwise keep
    the decimal digits of every script and read them as an integer. Digits
    from other scripts make the value unreadable, so '1,500.50' is 150050 and
    an Arabic-Indic number is null.
    """
    t = strip_text(col)
    marked = None
    for m in NO_PRICE_MARKERS:
        cond = t.contains(m)
        marked = cond if marked is None else (marked | cond)
    return F.when(~marked, ascii_bigint(digits_only(t)))


def parse_grouped_int(col: Column | str) -> Column:
    """'18,500' to 18500: trim, drop commas, then ASCII digits only."""
    return ascii_bigint(F.regexp_replace(strip_text(col), ",", ""))


def name_key(col: Column | str) -> Column:
    """Matching key for place names: lower case with whitespace and hyphens removed."""
    return F.regexp_replace(F.lower(_c(col)), f"{WS}|-", "")


# Ordinal levels of urban activity, lowest first.
ACTIVITY_LEVELS = ("Low", "Medium", "High", "Very High")


def activity_level(col: Column | str) -> tuple[Column, Column]:
    """Canonical activity label and its level 1-4; anything else gives nulls."""
    key = F.lower(strip_text(col))
    label = None
    level = None
    for i, name in enumerate(ACTIVITY_LEVELS, start=1):
        label = (F.when(key == name.lower(), F.lit(name)) if label is None
                 else label.when(key == name.lower(), F.lit(name)))
        level = (F.when(key == name.lower(), F.lit(i)) if level is None
                 else level.when(key == name.lower(), F.lit(i)))
    return label, level


def normalize_phone(col: Column | str) -> tuple[Column, Column]:
    """Repair a scraped phone number; returns (phone, kind).

    A plain or scientific-notation number is read as the integer it denotes
    (phones that passed through a float column come as '35123241.0' or
    '3.5123241E7'); other text keeps its ASCII digits. The leading zero lost
    by numeric storage is restored for 8-digit landlines and 10-digit mobiles.
    Kinds are landline, mobile, hotline and invalid; null stays null.
    """
    t = strip_text(col)
    is_number = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    num = t.try_cast("decimal(38,6)")
    whole = num.try_cast("decimal(38,0)")
    numeric_digits = F.when(
        (num >= 0) & (num == whole), whole.cast("string"))
    digits = F.when(is_number, numeric_digits).otherwise(
        F.regexp_replace(t, "[^0-9]", ""))
    n = F.length(digits)
    phone = (
        F.when(n == 8, F.concat(F.lit("0"), digits))
        .when((n == 9) & digits.startswith("0"), digits)
        .when((n == 10) & digits.startswith("1"), F.concat(F.lit("0"), digits))
        .when((n == 11) & digits.startswith("01"), digits)
        .when((n == 5) & digits.startswith("1"), digits)
    )
    kind = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(n == 8, "landline")
        .when((n == 9) & digits.startswith("0"), "landline")
        .when((n == 10) & digits.startswith("1"), "mobile")
        .when((n == 11) & digits.startswith("01"), "mobile")
        .when((n == 5) & digits.startswith("1"), "hotline")
        .otherwise("invalid")
    )
    return F.when(t.isNotNull(), phone), kind


def first_number(col: Column | str) -> Column:
    """First number written with ASCII digits and an optional fraction, else null."""
    s = F.regexp_extract(_c(col), r"([0-9]+(\.[0-9]+)?)", 1)
    return F.when(s != "", s.try_cast("double"))
