"""Code tables the cleaners use to encode categorical text.

The label spellings are part of the data and must stay as written,
including ``postponment`` and the space in ``re- inspect``.
"""

from __future__ import annotations

from pyspark.sql import Column

from civiclean.functions.text import col_of, encode, normal_text
from pyspark.sql import functions as F

# Severity of a housing violation's current status, from 0 (closed) to 10
# (reopened); any other label, or none, is -1.
SEVERITY = {
    "violation closed": 0,
    "violation dismissed": 1,
    "certification postponment granted": 2,
    "nov certified on time": 2,
    "nov certified late": 3,
    "certification postponment denied": 4,
    "complied in access area": 4,
    "currentstatus": 5,
    "notice of issuance sent to tenant": 5,
    "defect letter issued": 6,
    "lead docs submitted not acceptable": 6,
    "info nov sent out": 6,
    "nov sent out": 6,
    "first no access to re- inspect violation": 7,
    "second no access to re-inspect violation": 8,
    "false certification": 8,
    "invalid certification": 8,
    "not complied with": 9,
    "downgrade pending inspection": 9,
    "violation open": 9,
    "violation will be reinspected": 9,
    "civ14 mailed": 10,
    "violation reopen": 10,
}
SEVERITY_DEFAULT = -1

# Housing violation class: a, b and c are 1, 2 and 3; anything else is 0.
HOUSING_CLASS = {"a": 1, "b": 2, "c": 3}
HOUSING_CLASS_DEFAULT = 0

# ViolationStatus and RentImpairing flags: open/y are 1, close/n are 0, else -1.
STATUS_FLAG = {"open": 1, "y": 1, "close": 0, "n": 0}
STATUS_FLAG_DEFAULT = -1

# Shooting murder flag, lowercased but not trimmed: false 0, true 1, else 2.
MURDER_FLAG = {"false": 0, "true": 1}
MURDER_FLAG_DEFAULT = 2


def severity(c: Column | str) -> Column:
    return encode(normal_text(c), SEVERITY, SEVERITY_DEFAULT)


def housing_class(c: Column | str) -> Column:
    return encode(normal_text(c), HOUSING_CLASS, HOUSING_CLASS_DEFAULT)


def status_flag(c: Column | str) -> Column:
    return encode(normal_text(c), STATUS_FLAG, STATUS_FLAG_DEFAULT)


def murder_flag(c: Column | str) -> Column:
    return encode(F.lower(col_of(c)), MURDER_FLAG, MURDER_FLAG_DEFAULT)
