"""Address standardisation as built-in column expressions (no Python UDFs).

A *lot address* reads ``si_do gu dong lot`` and so names the neighbourhood; a
*road address* reads ``si_do gu road number``, which is the gazetteer key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c) -> Column:
    """Tokens of a string trimmed and split on runs of white space.

    A null or blank string has no tokens (an empty array, or null for null).
    """
    trimmed = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+"))


def token(c, n: int, tokens: Column | None = None) -> Column:
    """The n-th (1-based) white-space token, null when it does not exist."""
    toks = whitespace_tokens(c) if tokens is None else tokens
    return F.get(toks, n - 1)


def lot_parts(c) -> dict[str, Column]:
    """Province, district and neighbourhood tokens of a lot address."""
    toks = whitespace_tokens(c)
    return {"si_do": F.get(toks, 0), "gu": F.get(toks, 1), "dong": F.get(toks, 2)}


def address_key(c) -> Column:
    """Gazetteer lookup key of a road address: its first four tokens.

    The address is cut before its first '(' and before its first ',', so a
    trailing detail such as ``(상가동)`` or ``, 2층`` does not change the key;
    doubled spaces do not either.  Null when fewer than four tokens remain.
    """
    cut = F.substring_index(F.substring_index(_col(c), "(", 1), ",", 1)
    toks = whitespace_tokens(cut)
    return F.when(F.size(toks) >= 4, F.array_join(F.slice(toks, 1, 4), " "))


def dong_from_detail(c) -> Column:
    """Neighbourhood name inside a free-text address detail, else null.

    Takes the text after the last '(', before the first ')', before the first
    '/', then its last space-separated token, and keeps it only when it ends in
    '동' or '가'.
    """
    inner = F.substring_index(_col(c), "(", -1)
    inner = F.substring_index(inner, ")", 1)
    inner = F.substring_index(inner, "/", 1)
    last = F.substring_index(inner, " ", -1)
    return F.when(last.endswith("동") | last.endswith("가"), last)


def repair_district(address, code, name) -> Column:
    """Put the district name back where a district code stands in an address.

    If the address contains the code, its second single-space token becomes
    the name; otherwise the address is returned unchanged.
    """
    toks = F.split(_col(address), " ")
    fixed = F.array_join(
        F.concat(F.slice(toks, 1, 1), F.array(_col(name)), F.slice(toks, 3, F.greatest(F.size(toks), F.lit(1)))),
        " ")
    return F.when(_col(address).contains(_col(code)), fixed).otherwise(_col(address))


def compose_address(*parts) -> Column:
    """Join address parts with single spaces, skipping null parts."""
    return F.concat_ws(" ", *[_col(p) for p in parts])
