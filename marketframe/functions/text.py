"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: Java's \s misses U+3000 and NBSP without (?U).
_WS = r"(?U)\s"


def remove_ws(c: Column) -> Column:
    """Remove every Unicode white space character."""
    return F.regexp_replace(c, _WS + "+", "")


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def remove_chars(c: Column, chars: str) -> Column:
    """Remove each of ``chars``."""
    return F.translate(c, chars, "")


def normalize_text(c: Column, mode: str) -> Column:
    """The four clean-ups used on scraped text.

    ``all_ws`` removes all white space; ``space_crlf`` removes space, CR and LF;
    ``report`` removes LF, space, U+3000 and the full-width colon; ``subject``
    strips and lower-cases.
    """
    if mode == "all_ws":
        return remove_ws(c)
    if mode == "space_crlf":
        return remove_chars(c, " \r\n")
    if mode == "report":
        return remove_chars(c, "\n 　：")
    if mode == "subject":
        return F.lower(trim_ws(c))
    raise ValueError(f"unknown mode {mode!r}")


def count_char(c: Column, ch: str) -> Column:
    """How many times the single character ``ch`` occurs in ``c``."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


# Broker-name aliases applied in order to branch names: (substring, replacement).
BROKER_NAME_ALIASES = (
    ("臺銀證券", "臺銀"),
    ("台灣匯立", "台灣匯立證券"),
    ("犇", "(牛牛牛)"),
    ("口袋", "口袋證券"),
    ("聯邦", "聯邦商銀"),
)


def canonical_broker_name(c: Column) -> Column:
    """Remove ASCII spaces, then apply the aliases in order. An alias is skipped
    when the name already holds its result, so canonical names stay as they are.

    The aliases are folded with ``aggregate`` so each step refers to the name
    once; chaining ``when(...).otherwise(...)`` would copy the whole earlier
    expression into both branches and double the generated code per alias.
    """
    aliases = F.array(*[F.struct(F.lit(old).alias("old"), F.lit(new).alias("new"))
                        for old, new in BROKER_NAME_ALIASES])
    return F.aggregate(
        aliases, F.replace(c, F.lit(" "), F.lit("")),
        lambda acc, a: F.when(acc.contains(a["new"]), acc).otherwise(F.replace(acc, a["old"], a["new"])))
