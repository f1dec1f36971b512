"""Column functions for text: matching, decoding, hashing and cleaning.

Every function maps Columns to a Column with built-in Spark expressions, so
they run inside the JVM (and mostly inside whole-stage code generation).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def full_match_pattern(pattern: str) -> str:
    """Anchor a Java regular expression so that ``rlike`` matches the whole text.

    ``rlike`` searches; rules are written to match a complete request, so each
    pattern is wrapped as ``\\A(?:p)\\z``.
    """
    return "\\A(?:" + pattern + ")\\z"


def full_match(col: Column, pattern: str) -> Column:
    return col.rlike(full_match_pattern(pattern))


_GROUP_REFERENCE = re.compile(r"\\[1-9]|\(\?<[A-Za-z]")


def combined_full_match_pattern(patterns: Iterable[str]) -> str | None:
    """One anchored alternation equivalent to "fully matches any of the patterns".

    Each pattern keeps its own group, so inline flags stay local to it. Returns
    None when a pattern refers to a numbered group, whose numbering an
    alternation would shift, or names one, as names must not repeat.
    """
    unique = sorted({p for p in patterns if p is not None})
    if not unique or any(_GROUP_REFERENCE.search(p) for p in unique):
        return None
    return "\\A(?:" + "|".join("(?:" + p + ")" for p in unique) + ")\\z"


def any_full_match(col: Column, patterns: Iterable[str]) -> Column:
    """True when ``col`` fully matches any pattern; NULL patterns are ignored.

    The patterns run as one regular expression, so the text is scanned by a
    single matcher. An empty pattern list gives false, and a NULL input gives
    false.
    """
    unique = sorted({p for p in patterns if p is not None})
    if not unique:
        return F.lit(False)
    combined = combined_full_match_pattern(unique)
    if combined is not None:
        return F.coalesce(col.rlike(combined), F.lit(False))
    cond = None
    for p in unique:
        term = full_match(col, p)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def url_decode(col: Column) -> Column:
    """Decode URL-encoded UTF-8 text; '+' becomes a space.

    A '%' without two hex digits after it, or escaped bytes that are not valid
    UTF-8, give NULL. The JVM decoder substitutes U+FFFD for invalid bytes, so
    more replacement characters than the input spells out mark a failure.
    """
    decoded = F.try_url_decode(col)
    spelled_out = F.regexp_count(col, F.lit(f"{REPLACEMENT_CHAR}|(?i:%EF%BF%BD)"))
    bad_bytes = decoded.contains(REPLACEMENT_CHAR) & (F.regexp_count(decoded, F.lit(REPLACEMENT_CHAR)) > spelled_out)
    bad_escape = col.rlike("%(?![0-9a-fA-F]{2})")
    return F.when(bad_escape | bad_bytes, F.lit(None).cast("string")).otherwise(decoded)


_ESCAPE_TOKENS = "%u[0-9a-fA-F]{4}|%[0-9a-fA-F]{2}|%|[^%]+"


def unicode_unescape(col: Column) -> Column:
    """Decode ``%uXXXX`` as UTF-16 code units and ``%XX`` as code points 0-255.

    Any other '%' and '+' stay as they are. Units that do not form valid
    UTF-16 (an unpaired surrogate) give NULL instead of failing the job.
    """
    tokens = F.regexp_extract_all(col, F.lit(_ESCAPE_TOKENS), 0)

    def unit_hex(t: Column) -> Column:
        return (
            F.when(t.rlike("^%u[0-9a-fA-F]{4}$"), F.upper(F.substring(t, 3, 4)))
            .when(t.rlike("^%[0-9a-fA-F]{2}$"), F.concat(F.lit("00"), F.upper(F.substring(t, 2, 2))))
            .otherwise(F.hex(F.encode(t, "UTF-16BE")))
        )

    def unit_kind(t: Column) -> Column:
        u = F.upper(F.substring(t, 3, 4))
        is_unit = t.rlike("^%u[0-9a-fA-F]{4}$")
        return (
            F.when(is_unit & (u >= "D800") & (u <= "DBFF"), F.lit("H"))
            .when(is_unit & (u >= "DC00") & (u <= "DFFF"), F.lit("L"))
            .otherwise(F.lit("N"))
        )

    kinds = F.array_join(F.transform(tokens, unit_kind), "")
    hexes = F.array_join(F.transform(tokens, unit_hex), "")
    valid = kinds.rlike("^(N|HL)*$")
    return F.when(col.isNull(), F.lit(None).cast("string")).when(
        valid, F.decode(F.unhex(hexes), "UTF-16BE"))


def has_unicode_escape(col: Column) -> Column:
    return col.rlike("%u[0-9a-fA-F]{4}")


def md5_upper(col: Column) -> Column:
    """Upper-case hex MD5 over all UTF-8 bytes of the text; NULL stays NULL."""
    return F.upper(F.md5(col.cast("binary")))


def strip_whitespace(col: Column) -> Column:
    """Remove space, tab, LF, CR, FF, VT and NUL; keep every other character."""
    return F.regexp_replace(col, "[ \\t\\n\\r\\f\\x0B\\x00]", "")


_ISO_WITH_OFFSET = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\\z"


def parse_event_time(col: Column) -> Column:
    """ISO-8601 text with a zone offset to a second-precision timestamp.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction followed by
    ``Z`` or ``+HH:MM``/``-HH:MM``; the fraction is dropped. Anything else,
    impossible dates included, gives NULL. A cast does without the date formatter.
    """
    zone = F.when(col.endswith("Z"), "Z").otherwise(F.right(col, F.lit(6)))
    return F.when(col.rlike(_ISO_WITH_OFFSET), F.concat(F.left(col, F.lit(19)), zone).try_cast("timestamp"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ.

    Rendering or splitting this value into parts does not depend on the
    session time zone, nor on its clock changes.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    since_epoch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(utc_wall_clock(ts), fmt)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def split_fields(col: Column, separator: str) -> Column:
    """Split on a literal separator keeping empty fields, trailing ones too."""
    import re

    return F.split(col, re.escape(separator), -1)
