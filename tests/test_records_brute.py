"""The CSV line checks and record reader against a plain CSV state machine."""

import os
from collections import defaultdict

import pytest

import brute
from civiclean.plans import landing as L
from civiclean.plans.presets import HOUSING, SHOOTING


def parse(text):
    """CSV fields of ``text`` and the state at its end: 'ok', 'open' or 'bad'."""
    fields, cur, i, n = [], [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            while True:
                if i >= n:
                    return fields + ["".join(cur)], "open"
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                cur.append(text[i])
                i += 1
            if i < n and text[i] != ",":
                return fields, "bad"
        else:
            while i < n and text[i] != ",":
                if text[i] == '"':
                    return fields, "bad"
                cur.append(text[i])
                i += 1
        fields.append("".join(cur))
        cur = []
        if i >= n:
            return fields, "ok"
        i += 1


def strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def verdict(line, header, width):
    text = strip_cr(line)
    if brute.jtrim(text.split(",", 1)[0]).lower() == header:
        return "header", None
    if brute.blank(text):
        return "blank", None
    fields, state = parse(text)
    if state != "ok":
        return "bad_quotes", None
    n = len(fields)
    return ("short" if n < width else "long" if n > width else "ok"), n


def records(rows, header, width):
    """Good records (line_id -> (n_lines, fields)) and bad ones (line_id -> reason)."""
    by_file = defaultdict(list)
    for r in rows:
        by_file[r.file_name].append(r)
    good, bad = {}, {}
    for lines in by_file.values():
        lines.sort(key=lambda r: r.line_no)
        k = 0
        while k < len(lines):
            first = lines[k]
            text = strip_cr(first.line)
            n_lines = 1
            _, state = parse(text)
            if state == "open" and k + 1 < len(lines) and lines[k + 1].line_no == first.line_no + 1:
                text = text + "\n" + strip_cr(lines[k + 1].line)
                n_lines = 2
                k += 1
            k += 1
            if brute.blank(text) or brute.jtrim(text.split(",", 1)[0]).lower() == header:
                continue
            fields, state = parse(text)
            if state == "open":
                bad[first.line_id] = "open_quote"
            elif state == "bad":
                bad[first.line_id] = "bad_quotes"
            elif len(fields) != width:
                bad[first.line_id] = "wrong_field_count"
            else:
                good[first.line_id] = (n_lines, tuple(fields))
    return good, bad


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_validation_and_records_match_state_machine(spark, data_root, name):
    root = os.path.join(data_root, name)
    if not os.path.exists(os.path.join(root, "housing_lines.parquet")):
        pytest.skip(f"no tables in {root}")
    for table, header, preset, validate, read in (
            ("housing_lines", "violationid", HOUSING, L.housing_line_validation, L.housing_records),
            ("shooting_lines", "incident_key", SHOOTING, L.shooting_line_validation, L.shooting_records)):
        rows = spark.read.parquet(os.path.join(root, f"{table}.parquet")).collect()
        want = {r.line_id: verdict(r.line, header, preset.raw_width) for r in rows}
        got = {r.line_id: (r.verdict, r.n_fields) for r in validate(spark, root).collect()}
        assert got == want
        good_want, bad_want = records(rows, header, preset.raw_width)
        good, bad = read(spark, root)
        got_good = {r.line_id: (r.n_lines, tuple(r[3:])) for r in good.collect()}
        assert got_good == good_want
        assert {r.line_id: r.reason for r in bad.collect()} == bad_want
