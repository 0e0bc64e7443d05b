import os

import pandas as pd

from civiclean.plans import outputs


def _text(folder):
    return "".join(open(os.path.join(folder, p), encoding="utf-8", newline="").read()
                   for p in sorted(os.listdir(folder)) if p.startswith("part-"))


def test_writers_produce_their_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path)
    outputs.write_repaired_housing(spark, sf0001, f"{out}/repair")
    outputs.write_indexed_housing(spark, sf0001, f"{out}/h_idx")
    outputs.write_indexed_shooting(spark, sf0001, f"{out}/s_idx")
    outputs.write_housing_profile(spark, sf0001, f"{out}/h_prof")
    outputs.write_shooting_profile(spark, sf0001, f"{out}/s_prof")
    outputs.write_cleaned_housing(spark, sf0001, f"{out}/h_clean")
    outputs.write_line_quarantine(spark, sf0001, f"{out}/quarantine")
    outputs.write_records(spark, sf0001, f"{out}/records")
    assert spark.read.parquet(f"{out}/repair/rejects").count() > 0
    assert {"report=dates", "report=nulls", "report=missing_coords", "report=statuses"} <= set(os.listdir(f"{out}/h_prof"))
    assert _text(f"{out}/h_clean").startswith("Borough,StreetName,Postcode,Class,InspectionDate,")
    assert {r.verdict for r in spark.read.parquet(f"{out}/quarantine/housing").collect()} <= {
        "blank", "bad_quotes", "short", "long"}
    assert spark.read.parquet(f"{out}/records/housing_records").count() > 0


def test_command_line_runs_a_job_and_the_batch(spark, sf0001, tmp_path):
    from civiclean.__main__ import main

    main(["job", "housing_quote_histogram", "--root", sf0001, "--out", str(tmp_path / "hist")])
    got = dict(spark.read.parquet(str(tmp_path / "hist")).collect())
    from civiclean.plans import housing
    assert got == dict(housing.housing_quote_histogram(spark, sf0001).collect())
    main(["run-all", "--housing", os.path.join(sf0001, "housing_lines.parquet"),
          "--shooting", os.path.join(sf0001, "shooting_lines.parquet"), "--out", str(tmp_path / "all")])
    assert {"housing_cleaned", "shooting_cleaned", "housing_profile", "shooting_profile"} <= set(os.listdir(tmp_path / "all"))


def test_command_line_reads_raw_csv_files(spark, tmp_path):
    from civiclean.__main__ import main
    from civiclean.plans.presets import HOUSING_HEADER, SHOOTING_HEADER

    # Made-up export files with CRLF endings: one good record each, plus a short line.
    h = tmp_path / "housing"
    h.mkdir()
    row = ["1", "2", "3", "4", "BRONX", "6", "7", "8", "MAIN ST", "10", "10451"] + ["x"] * 4 + ["B", "01/05/2020"]
    row += ["x"] * 11 + ["NOV SENT OUT", "x", "x", "Open", "Y", "40.8", "-73.9"] + ["x"] * 6
    (h / "a.csv").write_bytes((HOUSING_HEADER + "\r\n" + ",".join(row) + "\r\n" + "9,9\r\n").encode())
    s = tmp_path / "shooting"
    s.mkdir()
    srow = ["7", "02/03/2021", "10:00:00", "QUEENS"] + ["x"] * 5 + ["true"] + ["x"] * 6
    srow += ['"1,000"', '"2,000"', "40.7", "-73.8", "POINT (-73.8 40.7)"]
    (s / "b.csv").write_bytes((SHOOTING_HEADER + "\r\n" + ",".join(srow) + "\r\n").encode())
    out = tmp_path / "out"
    main(["run-all", "--text", "--housing", str(h), "--shooting", str(s), "--out", str(out)])
    cleaned = [p for p in os.listdir(out / "housing_cleaned") if p.startswith("part-")]
    text = open(out / "housing_cleaned" / cleaned[0], encoding="utf-8").read().splitlines()
    assert text == ["Borough,StreetName,Postcode,Class,InspectionDate,CurrentStatus,ViolationStatus,RentImpairing,"
                    "Latitude,Longitude,POINT", "bronx,main st,10451,2,01/05/2020,6,1,1,40.8,-73.9,POINT (40.8 -73.9)"]
    shooting = [p for p in os.listdir(out / "shooting_cleaned") if p.startswith("part-")]
    lines = open(out / "shooting_cleaned" / shooting[0], encoding="utf-8", newline="").read().split("\n")
    assert lines[1] == "02/03/2021,queens,1,1000,2000,40.7,-73.8,point (-73.8 40.7)\r"
