import duckdb
import pytest

from siteselect import jobs
from siteselect.plans.census import CENSUS_CLEAN_SQL, CENSUS_ROLLUP_SQL, MATCH_ZONE_NAMES_SQL
from siteselect.plans.rent import RENT_NULL_PROFILE_SQL

CASES = {
    "census_clean": (CENSUS_CLEAN_SQL, jobs.census_clean),
    "census_rollup": (CENSUS_ROLLUP_SQL, jobs.census_rollup),
    "match_zone_names": (MATCH_ZONE_NAMES_SQL, jobs.match_zone_names),
    "rent_null_profile": (RENT_NULL_PROFILE_SQL, jobs.rent_null_profile),
}
TABLES = ("zones", "census_raw", "rent_raw")


def _norm(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows),
                  key=repr)


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, sub, name):
    root = f"{data_dir}/{sub}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    sql, job = CASES[name]
    want = con.execute(sql).fetchall()
    got = job(spark, root).collect()
    assert _norm(got) == _norm(want)
