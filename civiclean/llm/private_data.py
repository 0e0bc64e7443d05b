"""Personal data in texts: addresses of mail and machines, card and phone numbers.

Strict patterns find spans that prove themselves: a full mail address, four
numbers of an IP address, digits that pass a card's checksum, an international
phone number. Wide patterns propose many more candidates, which may overlap:
spelled-out mail addresses, numbers with other separators or without a prefix.

Boosted trees learn from all candidates what proven personal data looks like:
its digits, its groups, and the text around it. They never see what the strict
patterns ask for but the wide ones don't, so they can tell that a candidate is
alike without proof. Candidates kept out of the training calibrate a threshold
for each kind: the lowest score from which on at least ``PRECISION`` of them are
proven. Where no score is that sure, nothing is added. Where accepted candidates
overlap, proven ones stay and else the one with the highest score.

Spark has no function for the places of all matches. They follow from the
lengths of the matches and of the gaps between them, summed up along the text.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.functions.text import evaluated_once
from civiclean.llm.text import document_key, let, read
from civiclean.session import materialize

KINDS = ["email", "ip", "card", "phone"]
PRECISION = 0.95
# Rows that the trees learn from, drawn by hash, and rows with a proven span that a threshold needs above it.
TRAINING_ROWS = 100_000
LEAST_PROOF = 20
TREES, DEPTH, BINS = 20, 3, 200
BEFORE, AFTER = 32, 16

# Possessive quantifiers and a fixed start keep every search linear in the text. A match may start within a run of
# characters only where the match before it has ended.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_HOST = r"[A-Za-z0-9-]++"
_NUMBER = r"(?<![0-9])[0-9]++"
STRICT = {
    "email": rf"{_LOCAL}@{_HOST}(?:\.{_HOST})++",
    "ip": _NUMBER + r"\.[0-9]++" * 3,
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_MAILED = rf"(?:\x20?@\x20?|\x20?[(\[{{]at[)\]}}]\x20?){_HOST}(?:(?:\.|\x20?[(\[{{]dot[)\]}}]\x20?){_HOST})++"
# Four digits close together, which every IP address, card number and phone number has.
NUMBERS = r"[0-9](?:[^0-9]{0,5}+[0-9]){3}"
_DIGITS = r"[0-9]++(?:[\x20()./_-]{1,3}+[0-9]++)*+"
WIDE = {
    "email": rf"{_LOCAL}(?:{_MAILED}|\x20at\x20{_HOST}(?:\x20dot\x20{_HOST})++)",
    "ip": _NUMBER + r"(?:[\x20,:_-]|\x20?[(\[{]?\.[)\]}]?\x20?)[0-9]++" * 3,
    "card": _DIGITS,
    "phone": r"\+?+\(?+" + _DIGITS,
}
# Words near personal data of each kind.
CUES = {
    "email": r"\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b",
    "ip": r"\b(?:ip|host|server|address|client|login|from)\b",
    "card": r"\b(?:card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte)\b",
    "phone": r"\b(?:phone|tel|telephone|mobile|cell|call|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b",
}


def _may_have(text: Column, kind: str, strict: bool) -> Column:
    """A quick test that every text with a match passes."""
    if kind == "email":
        marks = ["@"] if strict else ["@", " dot ", "at)", "at]", "at}"]
        return F.array_contains(F.array(*[F.contains(text, F.lit(mark)) for mark in marks]), True)
    if kind == "phone" and strict:
        return F.contains(text, F.lit("+"))
    return F.col("has_numbers")


def _pieces(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Every match of a pattern in a text: its number ``i``, the length of the gap before it and the text on both sides. Null without any."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
        F.length(gap).cast("long").alias("length"), F.right(gap, F.lit(BEFORE)).alias("before"), F.left(gap, F.lit(AFTER)).alias("after")))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = let(found, lambda matches: F.when(F.size(matches) > 0, let(gaps, lambda gap: F.transform(matches, lambda match, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), i.alias("i"), match.alias("match"), F.get(gap, i)["length"].alias("gap"),
        F.get(gap, i)["before"].alias("before"), F.get(gap, i + 1)["after"].alias("after"))))))
    return F.when(_may_have(text, kind, strict), pieces)


def passes_luhn(digits: Column) -> Column:
    """Whether a text of digits has a right card checksum: every second digit from the right doubled, digits summed."""
    backwards = F.split(F.reverse(digits), "")
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _in_range(kind: Column, match: Column, digits: Column, strict: Column) -> Column:
    """Whether a match can be of its kind by its numbers alone."""
    n = F.length(digits)
    small = lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4
    parts = F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0))
    ip = F.forall(parts, lambda part: small(part) & (F.right(F.concat(F.lit("00"), part), F.lit(3)) <= "255"))
    return (F.when(kind == "email", F.lit(True)).when(kind == "ip", ip)
            .when(kind == "card", n.between(F.when(strict, 14).otherwise(12), 19) & (~strict | passes_luhn(F.left(digits, F.lit(19)))))
            .otherwise(n.between(F.when(strict, 10).otherwise(7), 15)))


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``key, kind, start, end, proven`` and features of every candidate; ``key`` stands for the document, ends are exclusive."""
    found = [_pieces(F.col("text"), kind, patterns[kind], patterns is STRICT) for patterns in (STRICT, WIDE) for kind in KINDS]
    numbered = docs.select("doc_id", "text", evaluated_once(F.col("text").rlike(NUMBERS), "has_numbers"))
    pieces = (numbered.select(document_key().alias("key"), F.explode(F.flatten(F.array_compact(F.array(*found)))).alias("piece"))
              .select("key", "piece.*"))
    # Rows that agree in id and text are one document here.
    pieces = pieces.dropDuplicates(["key", "kind", "strict", "i"])
    so_far = Window.partitionBy("key", "kind", "strict").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
    digits = F.regexp_replace("match", "[^0-9]+", "")
    spans = (placed.withColumns({"start": F.col("end") - F.length("match"), "digits": digits})
             .where(_in_range(F.col("kind"), F.col("match"), F.col("digits"), F.col("strict"))))
    groups = F.regexp_extract_all("match", F.lit("[0-9]+"), F.lit(0))
    cue = F.lit(False)
    for kind, pattern in CUES.items():
        cue = F.when(F.col("kind") == kind, F.lower("before").rlike(pattern)).otherwise(cue)
    number = lambda test: test.cast("double")
    features = {
        "kind_number": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")),
        "n_digits": F.length("digits"), "n_letters": F.length(F.regexp_replace("match", "[^A-Za-z]+", "")), "n_groups": F.size(groups),
        "longest_group": F.coalesce(F.array_max(F.transform(groups, lambda g: F.length(g))), F.lit(0)),
        "last_group": F.length(F.element_at(F.concat(F.array(F.lit("")), groups), -1)),
        "checksum": number(F.when(F.col("kind") == "card", passes_luhn(F.left("digits", F.lit(19)))).otherwise(False)),
        "last_label": F.length(F.regexp_extract("match", "([A-Za-z]*)$", 1)),
        "cue": number(cue), "joined_before": number(F.col("before").rlike(r"[\w+.,/-]$")), "joined_after": number(F.col("after").rlike(r"^[\w/-]|^[.,][0-9]")),
        "amount": number(F.concat_ws(" ", F.right("before", F.lit(4)), F.left("after", F.lit(4))).rlike(r"[$€£%°=#]|\b(?:kg|km|cm|mm|mb|gb)\b")),
        "digits_near": F.length(F.regexp_replace(F.concat("before", "after"), "[^0-9]+", "")),
    }
    spans = spans.withColumns({name: value.cast("double") for name, value in features.items()})
    return spans.groupBy("key", "kind", "start", "end").agg(
        F.bool_or("strict").alias("proven"), *[F.max(name).alias(name) for name in features])


FEATURES = ["kind_number", "n_digits", "n_letters", "n_groups", "longest_group", "last_group", "checksum", "last_label", "cue",
            "joined_before", "joined_after", "amount", "digits_near"]


def _thresholds(held_out: DataFrame) -> dict[str, float]:
    """For each kind, the lowest score, in steps, from which on enough of the candidates are proven."""
    bins = held_out.groupBy("kind", F.floor(F.col("score") * BINS).alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.count_if("proven").alias("proven"))
    above = Window.partitionBy("kind").orderBy(F.desc("bin"))
    sure = bins.select("kind", "bin", F.sum("n").over(above).alias("n"), F.sum("proven").over(above).alias("proven"))
    sure = sure.where((F.col("proven") >= PRECISION * F.col("n")) & (F.col("proven") >= LEAST_PROOF))
    return {row.kind: row.bin / BINS for row in sure.groupBy("kind").agg(F.min("bin").alias("bin")).collect()}


def accepted_spans(candidates: DataFrame) -> DataFrame:
    """``key, run, kind, start, end, proven`` of the proven candidates and of those that the trees find like them.

    Spans of one document overlap, directly or through others, only if they have the same ``run``.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates.withColumns({
        "label": F.col("proven").cast("double"), "fold": F.pmod(F.xxhash64("key"), F.lit(1 << 20)).cast("int")}))
    learned = rows.where("fold % 4 != 3")
    n, n_proven = learned.agg(F.count(F.lit(1)), F.count_if("proven")).first()
    proven = rows.where("proven").select("key", "kind", "start", "end", "proven", F.lit(2.0).alias("score"))
    if n_proven in (0, n):
        return _without_overlaps(proven)
    share = min(1.0, TRAINING_ROWS / n)
    sample = learned.where(F.pmod(F.xxhash64("key", "start", "kind"), F.lit(1 << 20)) < share * (1 << 20)).select("features", "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(sample)
    scored = materialize(model.transform(rows).select("key", "kind", "start", "end", "proven", "fold", vector_to_array("probability")[1].alias("score")),
                         "private-data-scores")
    likely = F.lit(False)
    for kind, threshold in _thresholds(scored.where("fold % 4 = 3")).items():
        likely = likely | ((F.col("kind") == kind) & (F.floor(F.col("score") * BINS) / BINS >= threshold))
    return _without_overlaps(proven.unionByName(scored.where(~F.col("proven") & likely).select(*proven.columns)))


def _without_overlaps(spans: DataFrame) -> DataFrame:
    """Of each run of overlapping spans the proven ones or, without any, the one with the highest ``score``."""
    # A span starts a run if all before it have ended.
    along = Window.partitionBy("key").orderBy("start", "end", "kind")
    spans = spans.withColumn("starts", F.coalesce(
        F.col("start") >= F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True)).cast("int"))
    runs = spans.withColumn("run", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    best = F.row_number().over(Window.partitionBy("key", "run").orderBy(F.desc("score"), "start", F.desc("end"), "kind"))
    return runs.withColumn("place", best).where("proven or place = 1").select("key", "run", "kind", "start", "end", "proven")


def private_spans(docs: DataFrame) -> DataFrame:
    """``key, run, kind, start, end, proven`` of the personal data in ``docs``; ``key`` is the document's ``document_key``."""
    return materialize(accepted_spans(materialize(candidate_spans(docs), "private-data-candidates")), "private-data")


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of proven spans of each kind, ``base_sha256`` and ``spans`` for every row of ``docs``.

    ``spans`` lists all spans as ``kind:start:end`` in code points, by start and then by kind, and ``base_sha256`` is the
    hash of the same list of proven ones. Null and empty texts have none. Repeated rows each get the same spans.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    counts = [F.count_if((F.col("kind") == kind) & F.col("proven")).alias(f"n_{kind}") for kind in KINDS]
    listed = private_spans(docs).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "end", "kind", "proven"))).alias("all"), *counts)
    names = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    rows = docs.select("doc_id", document_key().alias("key")).join(listed, "key", "left")
    return rows.select("doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS],
                       F.sha2(F.coalesce(names(F.filter("all", lambda s: s.proven)), F.lit("")), 256).alias("base_sha256"),
                       F.coalesce(names(F.col("all")), F.lit("")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, such as ``[email]``; overlapping spans become one."""
    merged = private_spans(docs).groupBy("key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind"))
    listed = merged.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    before = lambda i: F.coalesce(F.get("spans", i - 1)["end"], F.lit(0))
    cut = lambda start, length: F.substr(F.col("doc.text"), (start + 1).cast("int"), length.cast("int"))
    parts = F.transform("spans", lambda s, i: F.concat(cut(before(i), s.start - before(i)), F.lit("["), s.kind, F.lit("]")))
    last = F.element_at("spans", -1)["end"]
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(
        F.concat(F.array_join(parts, ""), cut(last, F.length("doc.text") - last)))
    rows = docs.select(document_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(listed, "key", "left")
    return rows.select(*[text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def private_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of every document."""
    return find_private_data(read(spark, root, "documents"))
