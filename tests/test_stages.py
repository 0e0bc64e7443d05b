"""Single stages from files, and reports over several files."""

import os

from civiclean.__main__ import main
from civiclean.operators.fields import with_fields
from civiclean.plans import housing, outputs, shooting, stages


def lines_of(folder):
    return [line for part in sorted(os.listdir(folder)) if part.startswith("part-")
            for line in open(os.path.join(folder, part), encoding="utf-8", newline="").read().split("\n")[:-1]]


def test_stages_run_from_raw_and_from_indexed_files(spark, sf0001, tmp_path):
    out = str(tmp_path)
    raw = spark.read.parquet(f"{sf0001}/shooting_lines.parquet").orderBy("line_id").coalesce(1)
    raw.select("line").write.option("lineSep", "\n").text(f"{out}/raw")
    main(["write", "indexed_shooting", "--root", sf0001, "--out", f"{out}/indexed"])
    for name, flags in (("raw", []), ("indexed", ["--indexed"])):
        for stage in ("shoot", "clean_shoot"):
            main(["stage", stage, "--input", f"{out}/{name}", "--out", f"{out}/{name}-{stage}", *flags])
        assert lines_of(f"{out}/{name}-clean_shoot") == [r.text for r in sorted(shooting.write_cleaned_shooting_csv(spark, sf0001).collect())]
    outputs.write_shooting_profile(spark, sf0001, f"{out}/profile")
    for report in ("dates", "nulls", "missing_coords"):
        want = lines_of(f"{out}/profile/report={report}")
        assert want and want == lines_of(f"{out}/raw-shoot/report={report}") == lines_of(f"{out}/indexed-shoot/report={report}")


def test_indexed_lines_keep_their_numbers_in_any_order(spark, tmp_path):
    row = lambda i, lat: f"{i}," + ",".join(["x"] * 33 + [lat, "-73.9"] + ["x"] * 6)
    (tmp_path / "b.txt").write_bytes(f"INDEX,ViolationID\n{row(70, '')}\r\n".encode())
    (tmp_path / "a.txt").write_bytes(f"INDEX,ViolationID\n{row(500, '40.7')}\n{row(9, '(null)')}\nINDEX\n".encode())
    got = stages.run_stage(spark, "house", str(tmp_path / "*.txt"), str(tmp_path / "out"))
    assert sorted(r.value for r in got.where("report = 'missing_coords'").collect()) == ["70", "9"]


def test_housing_stage_cleans_raw_files(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/housing_lines.parquet").orderBy("line_id").coalesce(1)
    raw.select("line").write.option("lineSep", "\n").text(str(tmp_path / "raw"))
    got = stages.run_stage(spark, "clean_house", str(tmp_path / "raw"), str(tmp_path / "out"), indexed=False).collect()
    assert [tuple(r) for r in got] == [("cleaned", "n_rows", str(housing.clean_housing(spark, sf0001).count()))]


def test_profile_of_no_lines_and_of_a_repeated_number(spark):
    empty = spark.createDataFrame([], "INDEX long, line string")
    dates = [("dates", "FirstDate", None), ("dates", "LastDate", None)]
    assert sorted(map(tuple, housing.profile_of(with_fields(empty, quoted=False)).collect())) == dates
    short = spark.createDataFrame([(7, "a,b"), (7, "a,b")], "INDEX long, line string")
    found = [tuple(r) for r in shooting.profile_of(with_fields(short, quoted=True)).collect()]
    assert found.count(("missing_coords", "MissingCoordinatesRow", "7")) == 2
    assert ("nulls", "Column3", "2") in found and ("nulls", "Column2", "2") not in found
