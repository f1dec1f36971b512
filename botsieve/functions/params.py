"""Key-value parameter lists: query strings, form bodies and cookie headers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.functions.text import has_unicode_escape, unicode_unescape, url_decode


def query_string(request: Column) -> Column:
    """The text after the first '?' of a URL or request line, minus ' HTTP/x'."""
    after = F.when(F.instr(request, "?") > 0,
                   F.substring(request, F.instr(request, "?") + 1, F.length(request)))
    return F.regexp_replace(after, r" HTTP/[0-9.]+\z", "")


def decode_cookie_value(value: Column) -> Column:
    return F.when(has_unicode_escape(value), unicode_unescape(value)).otherwise(url_decode(value))


def cookie_entries(header: Column) -> Column:
    """Cookie header to an array of struct(k, v) with trimmed names and decoded values.

    Pieces split on ';' and then at the first '='. Pieces without '=', with an
    empty name, an empty value or a value that fails to decode are dropped.
    For repeated names only the last piece is kept.
    """
    raw = F.transform(
        F.filter(F.split(F.coalesce(header, F.lit("")), ";", -1), lambda p: F.instr(p, "=") > 0),
        lambda p: F.struct(
            F.trim(F.substring_index(p, "=", 1)).alias("k"),
            F.substring(p, F.instr(p, "=") + 1, F.length(p)).alias("raw"),
        ),
    )
    decoded = F.transform(
        F.filter(raw, lambda x: (x["k"] != "") & (x["raw"] != "")),
        lambda x: F.struct(x["k"].alias("k"), decode_cookie_value(x["raw"]).alias("v")),
    )
    kept = F.filter(decoded, lambda x: x["v"].isNotNull())
    return keep_last_per_key(kept)


def keep_last_per_key(entries: Column) -> Column:
    """Drop every entry (k, v) whose key appears again later in the array.

    Entries are sorted by key and back, so that long bodies take no comparison of all pairs.
    """
    def last_ones(placed: Column) -> Column:
        return F.filter(placed, lambda x, n: F.coalesce(F.get(placed, n + 1)["k"] != x["k"], F.lit(True)))

    by_key = F.array_sort(F.transform(entries, lambda x, i: F.struct(x["k"].alias("k"), i.alias("i"), x["v"].alias("v"))))
    # An array of one element names the sorted entries, so that they are sorted once.
    kept = F.get(F.transform(F.array(by_key), last_ones), F.lit(0))
    in_order = F.array_sort(F.transform(kept, lambda x: F.struct(x["i"].alias("i"), x["k"].alias("k"), x["v"].alias("v"))))
    return F.transform(in_order, lambda x: F.struct(x["k"].alias("k"), x["v"].alias("v")))


def cookie_map(header: Column) -> Column:
    """Cookie header to map<name, decoded value>; never NULL."""
    entries = cookie_entries(header)
    return F.map_from_entries(
        F.transform(entries, lambda x: F.struct(x["k"].alias("key"), x["v"].alias("value"))))


def cookie_value(header: Column, name: str) -> Column:
    """Decoded value of one cookie name, as ``cookie_map(header)[name]`` would give it.

    The last piece of that name with a non-empty value that decodes wins. One
    search finds the last value; only if it does not decode are all pieces looked at.
    """
    every = _last_decoded(header, name)
    if not name or name != name.strip(" ") or "=" in name or ";" in name:
        return every
    last = F.regexp_extract(header, "(?s)^.*(?:^|;) *" + re.escape(name) + " *=([^;]+)", 1)
    # An array of one element names the value, so that it is searched for once.
    decoded = F.get(F.transform(F.array(last), lambda v: F.when(v != "", F.coalesce(decode_cookie_value(v), every))), F.lit(0))
    return F.when(header.contains(name), decoded)


def _last_decoded(header: Column, name: str) -> Column:
    pieces = F.filter(F.split(header, ";", -1),
                      lambda p: (F.instr(p, "=") > 0) & (F.trim(F.substring_index(p, "=", 1)) == F.lit(name)))
    raw = F.filter(F.transform(pieces, lambda p: F.substring(p, F.instr(p, "=") + 1, F.length(p))),
                   lambda v: v != "")
    decoded = F.filter(F.transform(raw, decode_cookie_value), lambda v: v.isNotNull())
    return F.when(F.instr(header, name) > 0, F.element_at(decoded, -1))
