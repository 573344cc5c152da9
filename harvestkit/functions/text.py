"""String expressions used by the normalisers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing characters up to U+0020 (controls, tabs, newlines, space).
_EDGE_CONTROL = r"\A[\x{0}-\x{20}]+|[\x{0}-\x{20}]+\z"


def clean(c: Column) -> Column:
    """Trim every character up to U+0020 from both ends (tabs and newlines too)."""
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def is_blank(c: Column) -> Column:
    """True when the text is empty or only Java white space."""
    return c.rlike(r"\A\p{javaWhitespace}*\z")


def slug(c: Column) -> Column:
    """Replace every code point outside A-Z, a-z, 0-9 with one underscore."""
    return F.regexp_replace(c, r"[^A-Za-z0-9]", "_")


def keep_value(c: Column) -> Column:
    """A cleaned value is kept unless it is empty or the text ``null``."""
    return c.isNotNull() & (c != "") & (c != "null")


def strip_suffix(c: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix`` (matched literally)."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in suffix)
    return F.regexp_replace(c, escaped + r"\z", "")


def query_param(uri: Column, name: str) -> Column:
    """Raw value of query parameter ``name`` in ``uri``, or null."""
    v = F.regexp_extract(uri, r"[?&]" + name + r"=([^&#]*)", 1)
    return F.when(uri.rlike(r"[?&]" + name + r"="), v)


# A JSON escape token: an escaped backslash, or an escaped UTF-16 surrogate pair.
_ESCAPE_TOKEN = r"\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def _utf8_of_surrogate_pair(tok: Column) -> Column:
    """The character written as ``\\uD8xx\\uDCxx`` (a code point above U+FFFF)."""
    hi = F.conv(F.substring(tok, 3, 4), 16, 10).cast("long")
    lo = F.conv(F.substring(tok, 9, 4), 16, 10).cast("long")
    cp = F.lit(0x10000) + F.shiftleft(hi - F.lit(0xD800), 10) + (lo - F.lit(0xDC00))

    def byte(v: Column) -> Column:
        return F.lpad(F.hex(v), 2, "0")
    utf8 = F.concat(byte(F.shiftright(cp, 18).bitwiseOR(F.lit(0xF0))),
                    byte(F.shiftright(cp, 12).bitwiseAND(F.lit(0x3F)).bitwiseOR(F.lit(0x80))),
                    byte(F.shiftright(cp, 6).bitwiseAND(F.lit(0x3F)).bitwiseOR(F.lit(0x80))),
                    byte(cp.bitwiseAND(F.lit(0x3F)).bitwiseOR(F.lit(0x80))))
    return F.decode(F.unhex(utf8), "UTF-8")


def decode_surrogate_escapes(json_text: Column) -> Column:
    """Write escaped surrogate pairs of JSON text as the raw characters.

    Spark's JSON writer escapes characters above U+FFFF (emoji) as
    ``\\uD83D\\uDCDA`` while it writes every other character raw; this makes
    the text uniformly raw UTF-8. Escaped backslashes are tokens of their own,
    so an escaped backslash followed by ``uD83D`` text is left alone.
    """
    tokens = F.regexp_extract_all(json_text, F.lit(_ESCAPE_TOKEN), 0)
    pieces = F.split(json_text, _ESCAPE_TOKEN, -1)
    decoded = F.transform(tokens, lambda t: F.when(t == F.lit("\\\\"), t)
                          .otherwise(_utf8_of_surrogate_pair(t)))
    joined = F.array_join(F.zip_with(pieces, F.concat(decoded, F.array(F.lit(""))),
                                     lambda p, d: F.concat(p, d)), "")
    return F.when(json_text.rlike(r"\\u[dD][89abAB]"), joined).otherwise(json_text)


def iso_instant(ts: Column) -> Column:
    """Format a timestamp as an ISO-8601 UTC instant.

    The fraction of a second is printed only when present, as milliseconds
    or microseconds, like ``java.time.Instant.toString``.
    """
    micros = F.unix_micros(ts)
    frac = F.pmod(micros, F.lit(1_000_000))
    secs = F.floor(micros / F.lit(1_000_000))
    base = F.date_format(
        F.to_utc_timestamp(F.timestamp_seconds(secs), F.current_timezone()),
        "yyyy-MM-dd'T'HH:mm:ss")
    frac_txt = (F.when(frac == 0, F.lit(""))
                .when(F.pmod(frac, F.lit(1000)) == 0,
                      F.format_string(".%03d", (frac / 1000).cast("int")))
                .otherwise(F.format_string(".%06d", frac.cast("int"))))
    return F.when(ts.isNotNull(), F.concat(base, frac_txt, F.lit("Z")))


def parse_instant(c: Column) -> Column:
    """Parse an ISO instant (``...Z`` or with an offset) or a bare date as UTC."""
    s = F.trim(c)
    with_zone = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(s, F.lit("T00:00:00Z"))).otherwise(s)
    return F.coalesce(
        F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
