import pytest
from pyspark.sql import functions as F

from siteselect.functions import text as X
from siteselect.operators.lexicon import Lexicon

from brute import rent as rent_rule

RENT_CASES = [
    ("12,500 ج.م", 12500),
    ("اتصل لمعرفة السعر", None),
    ("السعر 9000", None),
    ("1,500.50", 150050),
    ("5000-7000", 50007000),
    ("٥٠٠٠", None),
    ("1٥2", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("\t 42,350 \t", 42350),
    (" EGP 6,930 ", 6930),
    ("99999999999999999999", None),
]


def test_parse_rent_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in RENT_CASES], "v string")
    got = [r[0] for r in df.select(X.parse_rent("v")).collect()]
    assert got == [e for _, e in RENT_CASES]
    assert [rent_rule(v) for v, _ in RENT_CASES] == [e for _, e in RENT_CASES]


# Invented place names: a key inside a longer key, two spellings that fold to one key, and a key
# with a hyphen.
LEXICON = [
    (1, "قرية القمر", "Moon Village"),
    (2, "قريه القمر", "Moon Village"),
    (3, "زهرة", "Zahra"),
    (4, "زهرة البعيدة", "Far Zahra"),
    (5, "المناجل", "El-Managel"),
    (6, "غرب", "Gharb"),
    (7, "تل-ورد", "Rose Hill"),
]

LOCATIONS = [
    ("زهرة/قرية القمر", "Zahra / Moon Village"),
    ("زهرة البعيدة", "Far Zahra"),
    ("المناجل", "El - Managel"),
    ("غربي", "Gharbي"),
    ("الواحة", "الواحه"),
    (None, None),
    ("\tزهرة،  قريه القمر ", "Zahra، Moon Village"),
    ("تل-ورد", "Rose Hill"),
    ("تل - ورد", "تل - ورد"),
    ("a\tb", "a\tb"),
]


def test_translate_cases(spark):
    lex = Lexicon.from_table(spark.createDataFrame(LEXICON, "entry_no int, term string, replacement string"))
    df = spark.createDataFrame([(v,) for v, _ in LOCATIONS], "v string")
    got = [r[0] for r in df.select(lex.translate("v")).collect()]
    assert got == [e for _, e in LOCATIONS]


def test_sequential_replacement_is_not_alternation(spark):
    lex = Lexicon.from_table(spark.createDataFrame(
        [(1, "bcd", "X"), (2, "ab", "Y")], "entry_no int, term string, replacement string"))
    df = spark.createDataFrame([("abcd",)], "v string")
    assert df.select(lex.translate("v")).first()[0] == "aX"


def test_long_lexicon_uses_fold(spark):
    rows = [(i, f"t{i:04d}", f"R{i}") for i in range(300)]
    lex = Lexicon.from_table(spark.createDataFrame(rows, "entry_no int, term string, replacement string"))
    df = spark.createDataFrame([("t0007 t0299",)], "v string")
    assert df.select(lex.translate("v")).first()[0] == "R7 R299"


PHONES = [
    ("31234567.0", "031234567", "landline"),
    ("1001234567.0", "01001234567", "mobile"),
    ("19999.0", "19999", "hotline"),
    ("-1234", None, "invalid"),
    ("3.5123241E7", "035123241", "landline"),
    ("03-9940027", "039940027", "landline"),
    ("+20 3 8210641", None, "invalid"),
    (None, None, None),
    (" 01001234567 ", "01001234567", "mobile"),
]


@pytest.mark.parametrize("raw,phone,kind", PHONES)
def test_normalize_phone(spark, raw, phone, kind):
    df = spark.createDataFrame([(raw,)], "v string")
    p, k = X.normalize_phone("v")
    r = df.select(p, k).first()
    assert (r[0], r[1]) == (phone, kind)


def test_census_parsing(spark):
    df = spark.createDataFrame([("18,500", "very high "), ("950", "Low"), ("N/A", None),
                                (None, "medium"), (" 1,234 ", "Huge")], "p string, a string")
    label, level = X.activity_level("a")
    got = [tuple(r) for r in df.select(X.parse_grouped_int("p"), label, level).collect()]
    assert got == [(18500, "Very High", 4), (950, "Low", 1), (None, None, None),
                   (None, "Medium", 2), (1234, None, None)]


def test_whitespace_helpers(spark):
    df = spark.createDataFrame([("  a    b\tc  ",), (None,)], "v string")
    r = df.select(X.strip_text("v"), X.collapse_whitespace("v"), X.name_key(F.lit("El-Ras  Tin"))).collect()
    assert r[0][0] == "a    b\tc"
    assert r[0][1] == "a b\tc"
    assert r[1][0] is None and r[0][2] == "elrastin"


def test_first_number(spark):
    df = spark.createDataFrame([("120 م²",), ("120.5 sqm",), ("٣٤",), ("0",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(X.first_number("v")).collect()] == [120.0, 120.5, None, 0.0, None, None]
