"""Small input tables written by the tests themselves (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

LOOKUP_PERIODS = [("1985-2015", "Recent past", True, 1985, 2015),
                  ("2035-2065", "Mid century", False, 2035, 2065),
                  ("2070-2100", "Late century", False, 2070, 2100)]
SCENARIOS = [("hist", "Historical"), ("ssp126", "Low"), ("ssp245", "Middle"),
             ("ssp370", "High"), ("ssp585", "Very high")]
VARIABLES = [("tas", "Mean temperature", "degF", 64.0, 82.0),
             ("sfcWind", "Wind speed", "m/s", 3.0, 4.0)]


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write ``{name: (rows, ddl_schema)}`` as ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def csv_lines(files: dict[str, str]) -> list[tuple]:
    """Landed lines ``(path, line_no, line)`` of CSV texts keyed by path."""
    rows = []
    for path, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((path, i, line))
    return rows


def lookups(models: list[str], codes: list[tuple[str, str]]) -> dict:
    return {
        "ensemble_models": ([(m, i + 1) for i, m in enumerate(models)], "model STRING, position INT"),
        "county_codes": (codes, "county STRING, fips STRING"),
        "map_periods": (LOOKUP_PERIODS, "period STRING, label STRING, is_hist BOOLEAN, "
                                         "start_year INT, end_year INT"),
        "atlas_scenarios": (SCENARIOS, "scenario STRING, label STRING"),
        "atlas_variables": (VARIABLES, "variable STRING, label STRING, unit_label STRING, "
                                       "range_min DOUBLE, range_max DOUBLE"),
    }


GRID_SCHEMA = ("store STRING, time STRING, iy INT, ix INT, lat DOUBLE, lon DOUBLE, value DOUBLE, "
               "loaded_at TIMESTAMP")
FEATURE_SCHEMA = ("ord BIGINT, id STRING, properties MAP<STRING,STRING>, "
                  "geometry STRUCT<type: STRING, coordinates: STRING>")


def box(w: float, s: float, e: float, n: float) -> list:
    return [[w, s], [e, s], [e, n], [w, n], [w, s]]


def feature(ord_: int, fid: str, name: str | None, gtype: str, coords) -> tuple:
    props = {"STATE": fid[:2], "COUNTY": fid[2:]}
    if name is not None:
        props["NAME"] = name
    return (ord_, fid, props, (gtype, json.dumps(coords)))


def grid_rows(store: str, times: list[str], values, mirrored: bool = False,
              loaded: dt.datetime | None = None) -> list[tuple]:
    """A 4 x 4 grid with lat = row + 0.5 and lon = column + 0.5."""
    loaded = loaded or dt.datetime(2026, 1, 1)
    rows = []
    for t in times:
        for r in range(4):
            for c in range(4):
                iy = 3 - r if mirrored else r
                rows.append((store, t, iy, c, r + 0.5, c + 0.5, values(t, r, c), loaded))
    return rows
