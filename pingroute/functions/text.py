"""Text helpers: UTF-8 repair, URL escaping, host names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column) -> Column:
    """Bytes read as UTF-8, each invalid byte sequence replaced by U+FFFD; null stays null."""
    return F.call_function("make_valid_utf8", col.cast("string"))


def percent_encode(col: Column) -> Column:
    """Escape text for a URL path: A-Z a-z 0-9 - . _ ~ kept, every other UTF-8 byte as %XX.

    ``url_encode`` does form encoding (space as '+', '*' kept, '~' escaped);
    three replacements turn that into strict percent-encoding. A literal '+'
    is already '%2B', so replacing '+' only touches encoded spaces.
    """
    encoded = F.url_encode(col)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def url_host(col: Column) -> Column:
    """The text between '://' and the next '/' of a URL."""
    after = F.substring_index(col, "://", -1)
    return F.when(F.instr(col, "://") > 0, F.substring_index(after, "/", 1))
