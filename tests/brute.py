"""Plain-Python restatements of the job rules, used only to check the Spark jobs.

They follow the rules literally (for example the lookahead split that
rescans the rest of the line at every comma), so they are slow but easy
to read against the job descriptions.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

QUOTED_SPLIT = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*\Z)')
LENIENT = re.compile(r'\A[ \t]*([0-9]{1,4})/([0-9]{1,4})/([0-9]{1,4})(?![0-9])')
SEVERITY = {
    "violation closed": 0, "violation dismissed": 1, "certification postponment granted": 2,
    "nov certified on time": 2, "nov certified late": 3, "certification postponment denied": 4,
    "complied in access area": 4, "currentstatus": 5, "notice of issuance sent to tenant": 5,
    "defect letter issued": 6, "lead docs submitted not acceptable": 6, "info nov sent out": 6,
    "nov sent out": 6, "first no access to re- inspect violation": 7,
    "second no access to re-inspect violation": 8, "false certification": 8, "invalid certification": 8,
    "not complied with": 9, "downgrade pending inspection": 9, "violation open": 9,
    "violation will be reinspected": 9, "civ14 mailed": 10, "violation reopen": 10,
}


def jtrim(s: str) -> str:
    a, b = 0, len(s)
    while a < b and ord(s[a]) <= 0x20:
        a += 1
    while b > a and ord(s[b - 1]) <= 0x20:
        b -= 1
    return s[a:b]


def blank(s: str | None) -> bool:
    return s is None or all(ord(ch) <= 0x20 for ch in s)


def missing(s: str | None, token: bool = True) -> bool:
    return blank(s) or (token and s == "(null)")


def housing_header(line: str) -> bool:
    return line.split('"', 1)[0].split(",", 1)[0] == "ViolationID"


def shooting_header(line: str) -> bool:
    return line.split(",", 1)[0] == "INCIDENT_KEY"


def parts(line: str) -> int:
    return line.rstrip('"').count('"') + 1


def repair(line: str) -> str | None:
    p = parts(line)
    if p == 1:
        return line.lower()
    if p == 3:
        a, b, c = line.rstrip('"').split('"')
        return (a + b.replace(",", "") + c).lower()
    return None


def qsplit(s: str) -> list[str]:
    return QUOTED_SPLIT.split(s)


def psplit(s: str) -> list[str]:
    return s.split(",")


def trimmed(fields: list[str]) -> list[str]:
    out = list(fields)
    while out and out[-1] == "":
        out.pop()
    return out


def lenient(s: str | None) -> dt.date | None:
    if s is None:
        return None
    m = LENIENT.match(s)
    if not m:
        return None
    mo, d, y = (int(g) for g in m.groups())
    if y == 0:
        return None
    months = y * 12 + mo - 1
    yy, mm = divmod(months, 12)
    try:
        return dt.date(yy, mm + 1, 1) + dt.timedelta(days=d - 1)
    except (ValueError, OverflowError):
        return None


def housing_repaired(rows):
    """rows: (line_id, line) -> sorted [(line_id, repaired)]"""
    out = []
    for lid, line in rows:
        if housing_header(line):
            continue
        r = repair(line)
        if r is not None:
            out.append((lid, r))
    return sorted(out)


def shooting_indexed(rows):
    kept = sorted((lid, line) for lid, line in rows if not shooting_header(line))
    return [(i + 1, line) for i, (_, line) in enumerate(kept)]


def null_counts(indexed_fields: list[list[str]], width: int) -> dict[str, int]:
    c = Counter()
    for f in indexed_fields:
        for i in range(max(len(f), width)):
            if i >= len(f) or missing(f[i]):
                c[f"Column{i}"] += 1
    return dict(c)


def strip_qc(v: str) -> str:
    if v.startswith('"'):
        v = v[1:]
    if v.endswith('"'):
        v = v[:-1]
    return v.replace(",", "")


def text_val(v: str) -> str:
    return "(null)" if missing(v) else strip_qc(v)


def status_flag(v: str) -> int:
    return {"open": 1, "y": 1, "close": 0, "n": 0}.get(jtrim(v).lower(), -1)


def clean_housing(indexed_fields):
    rows = set()
    for f in indexed_fields:
        if len(f) < 42:
            continue
        cls = {"a": 1, "b": 2, "c": 3}.get(jtrim(f[16]).lower(), 0)
        rows.add((text_val(f[5]), text_val(f[9]), text_val(f[11]), cls, text_val(f[17]),
                  SEVERITY.get(jtrim(f[29]).lower(), -1), status_flag(f[32]), status_flag(f[33]),
                  text_val(f[34]), text_val(f[35])))
    out = []
    for r in rows:
        r = tuple(x.lower() if isinstance(x, str) else x for x in r)
        if r[8] == "(null)" or blank(r[8]) or r[9] == "(null)" or blank(r[9]):
            continue
        out.append(r + (f"POINT ({r[8]} {r[9]})",))
    return sorted(out)


def clean_shooting(indexed_fields):
    rows = set()
    for f in indexed_fields:
        if len(f) < 22:
            continue
        flag = {"false": 0, "true": 1}.get(f[10].lower(), 2)
        rows.add((text_val(f[2]), text_val(f[4]), flag, text_val(f[17]), text_val(f[18]),
                  text_val(f[19]), text_val(f[20]), text_val(f[21])))
    out = []
    for r in rows:
        r = tuple(x.lower() if isinstance(x, str) else x for x in r)
        if r[6] == "(null)" or blank(r[6]) or r[7] == "(null)" or blank(r[7]):
            continue
        out.append(r)
    return sorted(out)
