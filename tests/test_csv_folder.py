"""Annual CSV files read from their folders. All files and values are made up."""

import pytest
from pyspark.sql import functions as F

from climatlas.plans.annual import read_annual_table, run_annual_folder_ingest
from climatlas.plans.county import annual_csv_lines, write_annual_csvs

FILES = {
    "east side/M1_hist_tas.csv": "﻿year,Alpha,Beta\r\n2000,280.5,NaN\r\n2001,,281\r\n",
    "east side/M2_hist_tas.csv": "Beta,year,Alpha\n1,2000,2\n3,2001,4",
    "east side/100%+_ssp370_pr.csv": "year,Ñame\n2020,1e-3\n",
    "M3_hist_tas.csv": "year,Alpha\n" + "".join(f"{y},{y / 7}\n" for y in range(1000, 3000)),
    "west/M1_hist_tas.csv": "Year,Alpha\n2000,1\n",
    "west/M1_hist.csv": "year,Alpha\n2000,1\n",
    "west/M2_hist_tas.csv": "\n",
    "west/M3_hist_tas.csv": "year,Alpha\n2000,1\n2000,1\n2001,  \n2002, nan \n2003,x\n2004, 5\n",
}


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("csv files")
    for name, text in FILES.items():
        (root / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (root / "in" / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # several tasks for one of the files
    try:
        run_annual_folder_ingest(spark, f"{root}/in/", f"{root}/table", f"{root}/rejects")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    return read_annual_table(spark, f"{root}/table"), spark.read.parquet(f"{root}/rejects")


def test_columns_are_matched_by_name(ingested):
    found = {(r.folder, r.model, r.variable, r.year, r.county): r.value for r in ingested[0].where("folder = 'east side'").collect()}
    assert found == {("east side", "M1", "tas", 2000, "Alpha"): 280.5, ("east side", "M1", "tas", 2000, "Beta"): None,
                     ("east side", "M1", "tas", 2001, "Alpha"): None, ("east side", "M1", "tas", 2001, "Beta"): 281.0,
                     ("east side", "M2", "tas", 2000, "Alpha"): 2.0, ("east side", "M2", "tas", 2000, "Beta"): 1.0,
                     ("east side", "M2", "tas", 2001, "Alpha"): 4.0, ("east side", "M2", "tas", 2001, "Beta"): 3.0,
                     ("east side", "100%+", "pr", 2020, "Ñame"): 1e-3}


def test_a_file_read_by_several_tasks_has_one_header(ingested):
    found = {r.year: r.value for r in ingested[0].where("model = 'M3' AND folder <> 'west' OR folder IS NULL").collect()}
    assert found == {y: y / 7 for y in range(1000, 3000)}


def test_bad_files_cost_their_own_rows_only(ingested):
    table, rejects = ingested
    assert {(r.path, r.reason) for r in rejects.collect()} == {
        ("west/M1_hist_tas.csv", "no year column"), ("west/M1_hist.csv", "bad name"), ("west/M2_hist_tas.csv", "no year column"),
        ("west/M3_hist_tas.csv", "repeated year"), ("west/M3_hist_tas.csv", "bad cell")}
    assert {(r.year, r.value) for r in table.where("folder = 'west'").collect()} == {(2001, None), (2002, None), (2003, None), (2004, 5.0)}


def test_written_files_read_back(spark, tmp_path):
    """Counties in another order in each file, missing values, and values with all their digits."""
    names = {"48001": "Zeta", "48002": "Élan", "48003": "48003"}
    rows = [(m, "hist", "tas", y, f, names[f], None if (y + int(f)) % 7 == 0 else (y * int(f)) / 3.0)
            for m in ("A", "B") for y in range(1990, 2010) for f in names]
    annual = spark.createDataFrame(rows, "model string, scenario string, variable string, year int, fips string, county string, value double")
    turned = annual.withColumn("fips", F.when(F.col("model") == "B", F.translate("fips", "13", "31")).otherwise(F.col("fips")))
    write_annual_csvs(spark, annual_csv_lines(turned), f"{tmp_path}/csv/area")
    headers = {p.read_text().split("\n")[0] for p in (tmp_path / "csv" / "area").glob("*.csv")}
    run_annual_folder_ingest(spark, f"{tmp_path}/csv", f"{tmp_path}/table", f"{tmp_path}/rejects")
    keys = ["model", "scenario", "variable", "year", "county", "value"]
    back = read_annual_table(spark, f"{tmp_path}/table").where("folder = 'area'").select(keys)
    assert len(headers) == 2 and sorted(map(str, back.collect())) == sorted(map(str, annual.select(keys).collect()))
