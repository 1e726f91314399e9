"""Queries without a SQL statement, checked against plain-Python brute force."""

import json
import math
import os
from collections import defaultdict, deque

import numpy as np

from climatlas.plans import county, grid, regions
from climatlas.sources.tables import read_table
from tests.oracle import assert_same, duck_connection


def _inside_ring(ring, x, y):
    inside = False
    n = len(ring)
    for i in range(n):
        (xi, yi), (xj, yj) = ring[i][:2], ring[(i + 1) % n][:2]
        if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
            inside = not inside
    return inside


def _contains(polys, x, y):
    return any(_inside_ring(p[0], x, y) and not any(_inside_ring(h, x, y) for h in p[1:])
               for p in polys)


def _features(spark, data_dir):
    out = []
    for r in read_table(spark, data_dir, "county_features").collect():
        if r["geometry"] is None:
            continue
        coords = json.loads(r["geometry"]["coordinates"])
        polys = [coords] if r["geometry"]["type"] == "Polygon" else coords
        name = (r["properties"] or {}).get("NAME") or r["id"]
        out.append((r["ord"], r["id"], name, polys))
    return out


def test_region_mask_matches_brute_force(spark, data_dir):
    feats = [f for f in _features(spark, data_dir) if f[1].startswith("48")]
    got = {(r["grid"], r["lat"], r["lon"]): (r["fips"], r["county"])
           for r in regions.region_mask(spark, data_dir).collect()}
    cells = grid.grid_cells(spark, data_dir).collect()
    assert len(got) == len(cells)
    for c in cells:
        hits = [f for f in feats if _contains(f[3], c["lon"], c["lat"])]
        want = (None, None)
        if hits:
            best = max(hits, key=lambda f: f[0])
            want = (best[1], best[2])
        assert got[(c["grid"], c["lat"], c["lon"])] == want


def test_mask_overlaps_matches_brute_force(spark, data_dir):
    feats = _features(spark, data_dir)
    want = {}
    for c in grid.grid_cells(spark, data_dir).collect():
        hits = sorted((f for f in feats if _contains(f[3], c["lon"], c["lat"])), key=lambda f: f[0])
        if len(hits) >= 2:
            want[(c["grid"], c["lat"], c["lon"])] = (len(hits), [f[1] for f in hits], hits[-1][1])
    got = {(r["grid"], r["lat"], r["lon"]): (r["n_features"], list(r["fips_list"]), r["winner_fips"])
           for r in regions.mask_overlaps(spark, data_dir).collect()}
    assert got == want


def test_scan_regions_and_conflicts(spark, data_dir):
    con = duck_connection(data_dir)
    assert_same(regions.select_regions(spark, data_dir), con, regions.SELECT_REGIONS_SQL)
    assert_same(regions.county_name_conflicts(spark, data_dir), con,
                regions.COUNTY_NAME_CONFLICTS_SQL)
    rows = regions.scan_regions(spark, data_dir).collect()
    feats = {f[0]: f for f in _features(spark, data_dir)}
    assert {r["ord"] for r in rows} == set(feats)
    for r in rows:
        assert [[[list(v) for v in ring] for ring in p] for p in r["polygons"]] == feats[r["ord"]][3]


def test_hotspot_patches_match_breadth_first_search(spark, data_dir):
    got = hot = {(r["grid"], r["lat"], r["lon"]): r for r in grid.hotspot_patches(spark, data_dir).collect()}
    hot = grid.hotspot_cells(grid.cell_period_mean_raster(spark, data_dir)).collect()
    cells = {(r["grid"], r["lat"], r["lon"]) for r in hot}
    assert set(got) == cells

    def neighbours(c):
        for d in cells:
            if d[0] != c[0] or d == c:
                continue
            if (d[1] == c[1] and abs(abs(d[2] - c[2]) - 0.01) <= 1e-9) or \
               (d[2] == c[2] and abs(abs(d[1] - c[1]) - 0.01) <= 1e-9):
                yield d

    seen = {}
    for start in sorted(cells):
        if start in seen:
            continue
        comp, queue = {start}, deque([start])
        while queue:
            for n in neighbours(queue.popleft()):
                if n not in comp:
                    comp.add(n)
                    queue.append(n)
        rep = min(comp, key=lambda c: (c[1], c[2]))
        for c in comp:
            seen[c] = (rep[1], rep[2], len(comp))
    for c, r in got.items():
        assert (r["patch_lat"], r["patch_lon"], r["patch_cells"]) == seen[c]


def test_approx_quantiles_within_tolerance(spark, data_dir):
    rows = county.masked_clean_grid(spark, data_dir).where("value IS NOT NULL").collect()
    periods = read_table(spark, data_dir, "map_periods").collect()
    groups = defaultdict(list)
    for r in rows:
        for p in periods:
            if (r["scenario"] == "hist") == p["is_hist"] and p["start_year"] <= r["year"] <= p["end_year"]:
                groups[(r["model"], r["scenario"], r["variable"], p["period"], r["fips"])].append(r["value"])
    got = county.approx_daily_quantiles(spark, data_dir).collect()
    assert {(r["model"], r["scenario"], r["variable"], r["period"], r["fips"]) for r in got} == set(groups)
    for r in got:
        values = np.sort(np.array(groups[(r["model"], r["scenario"], r["variable"], r["period"], r["fips"])]))
        n = len(values)
        assert r["n"] == n
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            exact = max(math.ceil(q * n), 1)
            lo = np.searchsorted(values, r[col], side="left") + 1
            hi = np.searchsorted(values, r[col], side="right")
            assert lo <= exact + 0.01 * n + 1 and hi >= exact - 0.01 * n - 1, (col, n, exact, lo, hi)


def test_preview_sample_is_a_subset_without_repeats(spark, data_dir):
    sample = grid.grid_preview_sample(spark, data_dir, fraction=0.05).collect()
    keys = [(r["model"], r["scenario"], r["variable"], r["member"], r["grid"], r["time"], r["lat"], r["lon"])
            for r in sample]
    assert len(keys) == len(set(keys))
    clean = {(r["model"], r["scenario"], r["variable"], r["member"], r["grid"], r["time"], r["lat"], r["lon"]): r["value"]
             for r in grid.load_clean_grid(spark, data_dir).collect()}
    n = len(clean)
    for r, k in zip(sample, keys):
        assert k in clean
    assert abs(len(keys) - 0.05 * n) <= 5 * math.sqrt(0.05 * n) + 5


def test_exported_csvs_read_back_exactly(spark, data_dir, tmp_path):
    # Materialised once: sums over shuffled rows may differ in the last bit between runs,
    # and the export is of a stored table.
    annual = county.load_county_annual(spark, data_dir).checkpoint()
    lines = county.annual_csv_lines(annual)
    written = county.write_annual_csvs(spark, lines, str(tmp_path / "csv"))
    stored = {(r["model"], r["scenario"], r["variable"], r["year"], r["county"]): r["value"]
              for r in annual.collect()}
    datasets = {f"{m}_{s}_{v}.csv" for (m, s, v, _, _) in stored}
    assert set(written) == datasets
    back = {}
    for name in written:
        m, s, v = name[:-4].split("_")
        with open(os.path.join(tmp_path, "csv", name), encoding="utf-8") as fh:
            text = fh.read().splitlines()
        header = text[0].split(",")
        assert header[0] == "year"
        years = [int(t.split(",")[0]) for t in text[1:]]
        assert years == sorted(years)
        for t in text[1:]:
            fields = t.split(",")
            for c, f in zip(header[1:], fields[1:]):
                back[(m, s, v, int(fields[0]), c)] = float(f) if f else None
    assert back == stored


def test_hot_cells_match_reference_sql(spark, data_dir):
    con = duck_connection(data_dir)
    sql = f"""WITH r AS ({grid.CELL_PERIOD_MEAN_RASTER_SQL}),
    f AS (SELECT grid, lat, lon, value AS fv FROM r
          WHERE variable = 'tas' AND scenario = 'ssp370' AND period = '2070-2100'),
    p AS (SELECT grid, lat, lon, value AS pv FROM r
          WHERE variable = 'tas' AND scenario = 'hist' AND period = '1985-2015'),
    c AS (SELECT grid, lat, lon, fv - pv AS change FROM f JOIN p USING (grid, lat, lon)
          WHERE fv - pv IS NOT NULL),
    m AS (SELECT grid, avg(change) AS mean_change FROM c GROUP BY grid)
    SELECT grid, lat, lon FROM c JOIN m USING (grid) WHERE change > mean_change"""
    want = {tuple(r) for r in con.execute(sql).fetchall()}
    got = {(r["grid"], r["lat"], r["lon"]) for r in grid.hotspot_patches(spark, data_dir).collect()}
    assert got == want
