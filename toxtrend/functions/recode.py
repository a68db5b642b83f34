"""Column expressions for recoding the coded values of person records.

Each recoding rule is built as Spark SQL expression text from its parameters
(the ``*_sql`` functions) and turned into a ``Column`` with one ``F.expr``
call.  Rules nest as text, so a whole recode is parsed once in the JVM rather
than assembled from thousands of small client-side calls, and the result is a
plain built-in expression that stays inside whole-stage code generation.

Inputs are column names or SQL expressions.  Missing values follow the coded
data's conventions: a missing input gives a missing output, and codes listed
as "missing" become NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_sql(v) -> str:
    """SQL literal text of a Python value."""
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(values: Iterable) -> str:
    return ", ".join(lit_sql(v) for v in values)


def composite_key_sql(*parts: str, sep: str = "_", missing: str = "NA") -> str:
    inner = ", ".join(f"coalesce(CAST({p} AS STRING), {lit_sql(missing)})" for p in parts)
    return f"concat_ws({lit_sql(sep)}, {inner})"


def composite_key(*parts: str, sep: str = "_", missing: str = "NA") -> Column:
    """Join parts as decimal text with ``sep``; a NULL part is written ``missing``.

    ``concat_ws`` alone would skip NULL parts, which would make ``1_NA_2`` and
    ``1_2`` collide, so each part is coalesced first.
    """
    return F.expr(composite_key_sql(*parts, sep=sep, missing=missing))


def null_codes_sql(c: str, codes: Iterable[int]) -> str:
    return f"CASE WHEN NOT ({c} IN ({_in_list(codes)})) THEN {c} END"


def null_codes(c: str, codes: Iterable[int]) -> Column:
    """Turn the listed codes into NULL; other values pass through, NULL stays NULL."""
    return F.expr(null_codes_sql(c, codes))


def missing_code_sql(c: str, year: str, cutoff_year: int, old_codes: Iterable[int],
                     new_codes: Iterable[int]) -> str:
    """Whether ``c`` is a missing-value code under the rule of the row's year."""
    return (f"CASE WHEN {year} <= {cutoff_year} THEN {c} IN ({_in_list(old_codes)}) "
            f"ELSE {c} IN ({_in_list(new_codes)}) END")


def versioned_null_codes_sql(c: str, year: str, cutoff_year: int, old_codes: Iterable[int],
                             new_codes: Iterable[int]) -> str:
    return (f"CASE WHEN NOT ({missing_code_sql(c, year, cutoff_year, old_codes, new_codes)}) "
            f"THEN {c} END")


def versioned_null_codes(c: str, year: str, cutoff_year: int, old_codes: Iterable[int],
                         new_codes: Iterable[int]) -> Column:
    """Null the codes that mean "missing" under the coding rule of each row's year.

    Years up to ``cutoff_year`` use ``old_codes``; later years use ``new_codes``.
    """
    return F.expr(versioned_null_codes_sql(c, year, cutoff_year, old_codes, new_codes))


def missing_code_flag(c: str, year: str, cutoff_year: int, old_codes: Iterable[int],
                      new_codes: Iterable[int]) -> Column:
    """True when the value is a code that the year's rule marks as missing (false for NULL)."""
    return F.expr(f"coalesce({missing_code_sql(c, year, cutoff_year, old_codes, new_codes)}, FALSE)")


def scale_valid(c: str, max_valid: int, divisor: float = 1.0) -> Column:
    """NULL for values above ``max_valid``; the rest divided by ``divisor``."""
    body = c if divisor == 1.0 else f"{c} / {lit_sql(float(divisor))}"
    return F.expr(f"CASE WHEN {c} <= {max_valid} THEN {body} END")


def threshold_flag_sql(c: str, max_valid: int, minimum) -> str:
    """``c >= minimum`` for valid values; NULL when ``c`` is NULL or above ``max_valid``."""
    return f"CASE WHEN {c} <= {max_valid} THEN {c} >= {lit_sql(minimum)} END"


def threshold_flag(c: str, max_valid: int, minimum) -> Column:
    return F.expr(threshold_flag_sql(c, max_valid, minimum))


def label_codes_sql(c: str, labels: Sequence[tuple[int, object]]) -> str:
    whens = " ".join(f"WHEN {c} = {lit_sql(code)} THEN {lit_sql(label)}" for code, label in labels)
    return f"CASE {whens} END"


def label_codes(c: str, labels: Sequence[tuple[int, object]]) -> Column:
    """Map codes to labels; unlisted codes and NULL become NULL."""
    return F.expr(label_codes_sql(c, labels))


def classify_ranges_sql(c: str, rules: Sequence[tuple[int, int, object]]) -> str:
    whens = " ".join(f"WHEN {c} >= {lo} AND {c} <= {hi} THEN {lit_sql(label)}"
                     for lo, hi, label in reversed(rules))
    return f"CASE {whens} END"


def classify_ranges(c: str, rules: Sequence[tuple[int, int, object]]) -> Column:
    """Map inclusive integer ranges to labels; when ranges overlap the last rule wins.

    Codes outside every range, and NULL, give NULL.
    """
    return F.expr(classify_ranges_sql(c, rules))


def bin_left_closed_sql(c: str, breaks: Sequence[float], labels: Sequence[object]) -> str:
    if len(labels) != len(breaks) - 1:
        raise ValueError("need one label per bin")
    whens = []
    for i, label in enumerate(labels):
        top = "<=" if i == len(labels) - 1 else "<"
        whens.append(f"WHEN {c} >= {breaks[i]} AND {c} {top} {breaks[i + 1]} THEN {lit_sql(label)}")
    return f"CASE {' '.join(whens)} END"


def bin_left_closed(c: str, breaks: Sequence[float], labels: Sequence[object]) -> Column:
    """Labelled bins ``[b_i, b_{i+1})``; the last bin also includes its top edge."""
    return F.expr(bin_left_closed_sql(c, breaks, labels))


def bin_right_closed_sql(c: str, breaks: Sequence[float], labels: Sequence[object]) -> str:
    if len(labels) != len(breaks) - 1:
        raise ValueError("need one label per bin")
    whens = []
    for i, label in enumerate(labels):
        bottom = ">=" if i == 0 else ">"
        whens.append(f"WHEN {c} {bottom} {breaks[i]} AND {c} <= {breaks[i + 1]} THEN {lit_sql(label)}")
    return f"CASE {' '.join(whens)} END"


def bin_right_closed(c: str, breaks: Sequence[float], labels: Sequence[object]) -> Column:
    """Labelled bins ``(b_i, b_{i+1}]``; the first bin also includes its bottom edge."""
    return F.expr(bin_right_closed_sql(c, breaks, labels))


def mask_has_sql(mask: str, categories: Sequence[str], category: str) -> str:
    return f"(({mask}) & {1 << list(categories).index(category)}) != 0"


def mask_has(mask: str, categories: Sequence[str], category: str) -> Column:
    """True when the bit of ``category`` is set in ``mask``."""
    return F.expr(mask_has_sql(mask, categories, category))


def mask_to_names(mask: str, categories: Sequence[str]) -> Column:
    """Sorted array of the category names whose bits are set in ``mask``."""
    names = ", ".join(lit_sql(v) for v in categories)
    return F.expr(f"array_sort(filter(array({names}), (name, i) -> "
                  f"shiftright({mask}, i) & 1 = 1))")
