"""SQL text builders for rule-compiled expressions.

Rule sets compile into large CASE expressions. Building them as SQL text and
parsing each with one ``F.expr`` call keeps plan construction fast; building
the same tree node by node through the Python Column API costs one round trip
to the JVM per node. Every rule value enters the text through ``lit`` or
``ident``, never unescaped.
"""

from __future__ import annotations

import re

_SAFE_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def lit(value) -> str:
    """A SQL literal for a Python value (strings escaped for the Spark parser)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return "'" + text + "'"


def ident(name: str) -> str:
    """A backtick-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def field(base: str, name: str) -> str:
    return f"{base}.{ident(name)}"


def full_match(col: str, pattern: str) -> str:
    return f"({col} RLIKE {lit('\\A(?:' + pattern + ')\\z')})"


def url_decode(x: str) -> str:
    """Same rule as ``botsieve.functions.text.url_decode``."""
    d = f"try_url_decode({x})"
    bad = (f"(contains({d}, {lit(chr(0xFFFD))}) AND NOT contains({x}, {lit(chr(0xFFFD))})"
           f" AND NOT contains(upper({x}), '%EF%BF%BD'))")
    return f"(CASE WHEN {bad} THEN CAST(NULL AS STRING) ELSE {d} END)"


def last_param(text: str, name: str) -> str:
    """Value of the last ``name=value`` piece of an '&'-separated text, else NULL.

    Found by plain search from the end; the value runs to the next '&'. Pieces
    split at their first '=', so a value may itself hold '='.
    """
    pieces, start = f"concat('&', {text})", lit(f"&{name}=")
    return (f"(CASE WHEN contains({pieces}, {start}) THEN "
            f"substring_index(substring_index({pieces}, {start}, -1), '&', 1) END)")


def case_by(key: str, branches: list[tuple[object, str]], default: str = "NULL") -> str:
    if not branches:
        return default
    parts = " ".join(f"WHEN {key} = {lit(k)} THEN {v}" for k, v in branches)
    return f"(CASE {parts} ELSE {default} END)"
