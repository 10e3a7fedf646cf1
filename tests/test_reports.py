"""Archive reports against DuckDB running the reference SQL over the same Parquet table."""

import math

import duckdb
import pytest

from quakeset.plans import report_sql, runs


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(report_sql.ORACLES))
def test_report_matches_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for table in ("archive_metadata", "esm_flatfile", "knet_flatfile", "knet_sites", "nga_flatfile"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    want = con.execute(report_sql.ORACLES[name]).fetchall()
    got = [tuple(r) for r in getattr(runs, name)(spark, root).collect()]
    assert rows_of(got) == rows_of(want)


def test_event_map_json_format(spark, data_dir):
    rows = runs.event_map_json(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    for r in rows:
        assert r.json.startswith("[") and r.json.endswith("]") and " " not in r.json
        assert ".0," not in r.json


def test_completeness_and_ranking(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    prof = {r.column: r.pct for r in runs.column_completeness(spark, root).collect()}
    assert prof["dataset"] == 100 and len(prof) == 49
    ranked = runs.rank_complete_columns(spark, root).collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(r.pct > 95 for r in ranked)


def test_approx_distinct_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    con = duckdb.connect()
    exact = dict((d, (s, e)) for d, s, e in con.execute(
        f"SELECT dataset, count(DISTINCT station_id), count(DISTINCT event_id) "
        f"FROM '{root}/archive_metadata.parquet' GROUP BY 1").fetchall())
    for r in runs.approx_distinct_stations(spark, root).collect():
        s, e = exact[r.dataset]
        assert abs(r.n_stations - s) <= 0.05 * s and abs(r.n_events - e) <= 0.05 * e


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_pga_percentiles_are_members_near_their_rank(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT floor(magnitude * 2) / 2 AS bin, PGA FROM '{root}/archive_metadata.parquet' "
        "WHERE magnitude IS NOT NULL AND PGA IS NOT NULL AND isfinite(magnitude) AND isfinite(PGA) AND PGA > 0"
    ).fetchall()
    bins = {}
    for b, v in rows:
        bins.setdefault(b, []).append(v)
    got = runs.pga_percentiles_by_magnitude(spark, root).collect()
    assert {r.bin for r in got} == set(bins)
    for r in got:
        vals = sorted(bins[r.bin])
        assert r.n == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            assert est in vals
            lo = vals.index(est) + 1
            hi = len(vals) - vals[::-1].index(est)
            # some rank of the estimate lies within 0.01 of q (or it is the value nearest q)
            fractions = [k / len(vals) for k in range(lo, hi + 1)]
            assert min(abs(f - q) for f in fractions) <= max(0.01, 1 / len(vals))
