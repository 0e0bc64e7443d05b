"""Personal data: strict spans against plain regular expressions, and what the trees add."""

import hashlib
import random
import re

import pytest

from civiclean.llm import private_data

STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def proven(text):
    """(start, order, end, kind) of all strict spans."""
    out = []
    for order, (kind, pattern) in enumerate(STRICT.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(part) <= 255 for part in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), order, m.end(), kind))
    return sorted(out)


# All made up for the test.
TEXTS = [None, "", "nothing here", "🙂 é me.too@mail.example.org, you@x", "a@b.c_d@e.f.g@h.i", "x@y.z." + "a" * 5_000, "a." * 3_000 + "b", "1" * 60_000,
         "1.2.3.4.5.6.7.8 256.1.1.1 0255.001.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112", "5 4111111111111111", "+1 (811) 555-3281 5 or +49 30 1234",
         "+4111 1111 1111 1111", "1 2 3 " * 5_000, "no 12.34 and 2021-03-04", "+" * 20_000 + "1"]


def test_strict_spans_match_plain_expressions(spark):
    rows = [(i, text, "a", 1) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "a", 1), (None, TEXTS[3], "a", 1)]
    got = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string, kind string, key int")).collect()
    assert len(got) == len(rows)
    for r in got:
        spans = proven(TEXTS[3] if r.doc_id is None else TEXTS[r.doc_id])
        named = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert r.base_sha256 == hashlib.sha256(named.encode()).hexdigest(), TEXTS[r.doc_id or 0]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[3] == kind for s in spans) for kind in STRICT]
        assert set(named.split(",")) <= set(r.spans.split(","))


@pytest.fixture(scope="module")
def letters(spark):
    """Made-up letters: most phone numbers are international, a few lack the plus; other long numbers are order numbers."""
    draw = random.Random(4)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    rows = []
    for i in range(600):
        phone = f"{'' if i % 30 == 0 else '+'}1 ({number(3)}) 555-{number(4)}"
        rows.append((i, f"Dear all,\nplease call me, phone {phone} before noon. Order {number(9)} has left, invoice {number(4)}/{number(7)}."))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_numbers_like_proven_ones_are_added_and_others_left_alone(letters):
    texts = dict(letters.collect())
    for r in private_data.find_private_data(letters).collect():
        start = texts[r.doc_id].index("phone ") + 6
        assert r.spans == f"phone:{start}:{texts[r.doc_id].index(' before')}"
        assert r.n_phone == (r.doc_id % 30 != 0)


def test_redaction_keeps_the_rest_of_the_text(letters, spark):
    rows = [(1, "é me@mail.example.org or +4111 1111 1111 1111.", "s"), (2, None, None), (3, "4111111111111111", "s")]
    got = private_data.redact(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    assert got.columns == ["doc_id", "text", "spans"]
    assert {r.doc_id: r.text for r in got.collect()} == {1: "é [email] or +[card].", 2: None, 3: "[card]"}
    assert private_data.redact(letters.limit(0)).count() == 0
