"""Column expressions for raw export text.

Every helper returns a built-in Spark expression, so it runs inside
whole-stage codegen on the executors. Regular expressions use ``\\A`` and
``\\z`` rather than ``^`` and ``$``: Java's ``$`` also matches before a final
line terminator, which would treat a trailing ``\\r`` as the end of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim removes: every code point up to U+0020.
CONTROL_OR_SPACE = "".join(chr(c) for c in range(0x21))

# The token the exports use for an explicit missing value.
NULL_TOKEN = "(null)"

# One field of a line whose double quotes are balanced: runs of ordinary
# characters and complete quoted sections, followed by its separating comma.
_BALANCED_FIELD = r'((?:[^,"]++|"[^"]*+")*+),'


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluated_once(expr: Column, name: str) -> Column:
    """``expr`` as a column that later filters cannot inline.

    Catalyst pushes filters below projections by substituting the projected
    expression, so a filter on, say, a split field would split the line
    again for every predicate. A one-element ``explode`` is a generator,
    which filters are not pushed through: the expression runs once per row.
    """
    return F.explode(F.array(expr)).alias(name)


def is_blank(c: Column | str) -> Column:
    """True for empty text or text made only of characters up to U+0020.

    Text that sorts from ``!`` on starts with a later character, so most values need no trimming.
    """
    c = col_of(c)
    return (c < F.lit("!")) & (F.length(java_trim(c)) == 0)


def is_missing(c: Column | str, tokens: tuple[str, ...] = (NULL_TOKEN,)) -> Column:
    """True when a value is absent, blank, or exactly one of ``tokens``."""
    c = col_of(c)
    test = c.isNull() | is_blank(c)
    if tokens:
        test = test | c.isin(*tokens)
    return test


def java_trim(c: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends, as Java's trim does."""
    return F.btrim(col_of(c), F.lit(CONTROL_OR_SPACE))


def strip_one_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return."""
    c = col_of(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def count_char(c: Column | str, ch: str) -> Column:
    """Number of occurrences of the single ASCII character ``ch``."""
    c = col_of(c)
    return F.octet_length(c) - F.octet_length(F.replace(c, F.lit(ch), F.lit("")))


def without_trailing(c: Column | str, ch: str) -> Column:
    """The text without the run of ``ch`` that ends it. Trimming reads the whole text, so only texts with such a run are trimmed."""
    c = col_of(c)
    return F.when(c.endswith(ch), F.rtrim(c, F.lit(ch))).otherwise(c)


def before_first(c: Column | str, delim: str) -> Column:
    """Text before the first ``delim``, or all of it when there is none."""
    return F.substring_index(col_of(c), delim, 1)


def plain_split(c: Column | str) -> Column:
    """Split at every comma, ignoring quotes, keeping trailing empty fields."""
    return F.split(col_of(c), ",", -1)


def quoted_split(c: Column | str) -> Column:
    """Split at each comma after which the rest of the text holds an even
    number of double quotes; quotes stay in the fields.

    With an even quote count that rule is the usual "comma outside quotes"
    toggle, which one regex pass extracts. With an odd count the rule is the
    toggle of the text behind one extra leading quote, which is removed again
    from the first field. This avoids a lookahead that rescans the rest of
    the line at every comma.
    """
    c = col_of(c)
    even = count_char(c, '"') % 2 == 0
    text = F.when(even, c).otherwise(F.concat(F.lit('"'), c))
    parts = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_BALANCED_FIELD), 1)
    first_unquoted = F.substring(F.element_at(parts, 1), F.lit(2), F.length(text))
    odd_parts = F.concat(F.array(first_unquoted), F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))))
    return F.when(even, parts).otherwise(odd_parts)


def trailing_comma_run(c: Column | str) -> Column:
    """Length of the run of commas that ends the text."""
    c = col_of(c)
    return F.octet_length(c) - F.octet_length(without_trailing(c, ","))


def fields_without_trailing_empty(c: Column | str, n_fields: Column) -> Column:
    """Field count once trailing empty fields are removed.

    Under both splits a trailing empty field is exactly a trailing comma, so
    the count follows from the text without building a second array. Text
    made only of commas has no non-empty field at all.
    """
    c = col_of(c)
    run = trailing_comma_run(c)
    return F.when(run == F.octet_length(c), F.lit(0)).otherwise(n_fields - run)


def field(arr: Column, pos: int | Column) -> Column:
    """Field at 0-based ``pos``, or NULL when the row is too short."""
    idx = F.lit(pos + 1) if isinstance(pos, int) else pos + 1
    return F.get(arr, idx - 1)


def strip_quotes_commas(c: Column | str) -> Column:
    """Drop one leading quote, one trailing quote and every comma."""
    c = col_of(c)
    return F.when(c.contains('"') | c.contains(","), F.regexp_replace(c, r'\A"|"\z|,', "")).otherwise(c)


def normal_text(c: Column | str) -> Column:
    """Lower case after trimming characters up to U+0020."""
    return F.lower(java_trim(c))


def encode(c: Column | str, mapping: dict[str, int], default: int) -> Column:
    """Look ``c`` up in a constant map; unknown or NULL keys give ``default``."""
    pairs = []
    for key, code in mapping.items():
        pairs += [F.lit(key), F.lit(code)]
    table = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(table, col_of(c)), F.lit(default)).cast("int")


def is_decimal_text(c: Column | str) -> Column:
    """True when the text reads as a plain decimal number."""
    return col_of(c).rlike(r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z")
