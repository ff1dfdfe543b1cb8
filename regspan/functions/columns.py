"""Column expressions for cleaning registry ids, activity codes, lookup keys and months.

Every function returns a native Spark ``Column`` so the work stays inside the JVM and
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month is `20`, two ASCII digits, `-` and a month number 01 to 12.
MONTH_PATTERN = r"\A20[0-9]{2}-(0[1-9]|1[0-2])\z"

# Widths of the three id parts (company root, branch, check digits) and of a code.
ID_PART_WIDTHS = (8, 4, 2)
ID_WIDTH = 14
CODE_WIDTH = 7
ZERO_CODE = "0000000"
ZERO_KEY = "0" * ID_WIDTH

# Unicode white space, as Java's UNICODE_CHARACTER_CLASS defines `\s`.
_WS = r"(?U)\s"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed only once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def digits_only(col: Column | str) -> Column:
    """Delete every character that is not an ASCII digit 0-9."""
    return F.regexp_replace(_c(col), "[^0-9]", "")


def pad_digits(col: Column | str, width: int) -> Column:
    """Strip non-digits and left-pad with zeros to ``width``, never truncating.

    ``lpad`` alone would cut a longer value down to ``width``; padding to the greater of
    ``width`` and the value's own length keeps over-long values over-long.
    """
    return _once(digits_only(col), lambda d: F.lpad(d, F.greatest(F.lit(width), F.length(d)), "0"))


def compose_key(basico: Column | str, ordem: Column | str, dv: Column | str) -> Column:
    """The 14-digit establishment id from its three raw parts, or NULL.

    NULL when a part is NULL or the empty string, or when the padded parts do not make
    exactly 14 characters. A part with characters but no digits becomes zeros.
    """
    parts = [_c(basico), _c(ordem), _c(dv)]
    key = F.concat(*[pad_digits(p, w) for p, w in zip(parts, ID_PART_WIDTHS)])
    return F.when(~id_part_missing(*parts), _once(key, lambda k: F.when(F.length(k) == ID_WIDTH, k)))


def id_part_missing(basico: Column | str, ordem: Column | str, dv: Column | str) -> Column:
    """True when any raw id part is NULL or empty."""
    out = None
    for p in (_c(basico), _c(ordem), _c(dv)):
        cond = p.isNull() | (p == "")
        out = cond if out is None else (out | cond)
    return out


def code_array(principal: Column | str, secondary: Column | str) -> Column:
    """Distinct valid activity codes of one record, sorted ascending; never NULL.

    The principal field (NULL as empty) keeps only digits and is padded to 7. The
    secondary list (NULL as empty) keeps digits and the separators `,` `;` `|`, which all
    become `,`; each piece is padded to 7. Codes of exactly 7 characters other than
    `0000000` survive, so `4711-3/01` is one code and space-fused codes drop out.

    The list is cleaned once as a string before it is split; the two small array
    lambdas measured faster than a lambda-free regex formulation.
    """
    main = pad_digits(F.coalesce(_c(principal), F.lit("")), CODE_WIDTH)
    rest = F.translate(
        F.regexp_replace(F.coalesce(_c(secondary), F.lit("")), "[^0-9,;|]", ""), ";|", ",,"
    )
    pieces = F.transform(
        F.split(rest, ",", -1),
        lambda x: F.lpad(x, F.greatest(F.lit(CODE_WIDTH), F.length(x)), "0"),
    )
    codes = F.concat(F.array(main), pieces)
    kept = F.filter(codes, lambda x: (F.length(x) == CODE_WIDTH) & (x != ZERO_CODE))
    return F.sort_array(F.array_distinct(kept))


def is_valid_month(col: Column | str) -> Column:
    """True when the text is exactly a `20YY-MM` month with MM from 01 to 12."""
    return F.coalesce(_c(col).rlike(MONTH_PATTERN), F.lit(False))


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(col), rf"\A{_WS}+|{_WS}+\z", "")


def month_class(raw: Column | str) -> tuple[Column, Column]:
    """Class a requested month: (status, cleaned month).

    NULL or empty is `current`; otherwise the stripped text must be a valid month
    (`month`), else `invalid`. White space alone is invalid.
    """
    r = _c(raw)
    stripped = strip_space(r)
    status = (
        F.when(r.isNull() | (r == ""), F.lit("current"))
        .when(is_valid_month(stripped), F.lit("month"))
        .otherwise(F.lit("invalid"))
    )
    month = F.when(status == "month", stripped).otherwise(F.lit(None).cast("string"))
    return status, month


def check_month(month: str) -> str:
    """Validate a month given as a job parameter; return it stripped or raise."""
    import re

    if month is None:
        raise ValueError("month is required")
    m = month.strip()
    if not re.fullmatch(r"20[0-9]{2}-(0[1-9]|1[0-2])", m):
        raise ValueError(f"invalid month {month!r}: expected 20YY-MM with MM 01-12")
    return m


def normalize_key(col: Column | str) -> Column:
    """Typed id text to the 14-digit lookup key; never NULL.

    Non-ASCII-digits are deleted, the last 14 digits kept, and the rest left-padded
    with zeros. Junk, NULL and empty text become fourteen zeros.
    """
    d = digits_only(F.coalesce(_c(col), F.lit("")))
    return F.lpad(F.right(d, F.lit(ID_WIDTH)), ID_WIDTH, "0")


def key_tokens(text: Column | str) -> Column:
    """Tokens of free text: maximal runs of characters other than white space, `,`, `;`."""
    return F.filter(F.split(F.coalesce(_c(text), F.lit("")), r"(?U)[\s,;]+", -1), lambda t: t != "")


def join_codes(codes: Column | str) -> Column:
    """A code list as comma-joined text; an empty list is the empty string."""
    return F.array_join(_c(codes), ",")


def split_codes(text: Column | str) -> Column:
    """Comma-joined text back to a code list, dropping empty pieces."""
    return F.filter(F.split(F.coalesce(_c(text), F.lit("")), ",", -1), lambda t: t != "")


def empty_codes() -> Column:
    """A typed empty array of codes."""
    return F.array().cast("array<string>")
