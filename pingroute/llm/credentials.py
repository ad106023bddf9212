"""Secret scan: known credential formats, and high-entropy strings found by a sliding window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pingroute.llm.spans import SPANS, listed, matches
from pingroute.llm.text import let

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{12,}+"
HEX = "[0-9a-f]{32,}+"

#: Window widths in characters; a candidate is judged by the widest that fits.
WINDOWS = (16, 20, 24)
WINDOW = WINDOWS[-1]
#: Character class -> (pattern, bits a character that a window of each width must hold). The first class that fits
#: counts. About 99 of 100 random strings of a class reach its limits. Strings of one letter case with separators come
#: from no usual encoding, so they need more, and their parts between the separators are judged as well.
CLASSES = {
    "hex": ("[0-9A-Fa-f]+", {16: 2.65, 20: 2.90, 24: 3.04}),
    "base32": ("[a-z2-7]+|[A-Z2-7]+", {16: 3.07, 20: 3.34, 24: 3.53}),
    "one letter case": ("[a-z0-9]+|[A-Z0-9]+", {16: 3.14, 20: 3.40, 24: 3.60}),
    "both letter cases": ("(?=.*[a-z])(?=.*[A-Z]).+", {16: 3.32, 20: 3.64, 24: 3.88}),
    "separators": (".+", {24: 4.0}),
}
#: Candidates that match one of these are no secrets: UUIDs, digests named as such, and stated placeholders.
ALLOWED = (
    "(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    "(?i)^(sha(1|256|384|512)|md5)[-_=]",
    "(?i)example|sample|placeholder|dummy|changeme",
)
_PIECE = 512


def window_entropy(text: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``width`` consecutive characters (0 for shorter texts).

    The sum of c*log2(c) over the window's character counts c is carried along:
    moving on by one changes the counts of the leaving and the entering character only.
    """
    def term(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(F.lit(0.0))

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def best(piece: Column) -> Column:
        first = F.left(piece, F.lit(width))
        chars = F.array_distinct(F.split(first, ""))
        start = F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0.0), lambda s, c: s + term(count(first, c)))

        def moved(state: Column, at: Column) -> Column:
            shared = F.substring(piece, at + 1, F.lit(width - 1))
            out, into = count(shared, F.substring(piece, at, F.lit(1))), count(
                shared, F.substring(piece, at + width, F.lit(1)))
            total = state["sum"] - term(out + 1) + term(out) - term(into) + term(into + 1)
            return F.struct(total.alias("sum"), F.least(state["low"], total).alias("low"))

        steps = F.when(F.length(piece) > width, F.sequence(F.lit(1), F.length(piece) - width)).otherwise(
            F.array().cast("array<int>"))
        low = let(start, lambda s: F.aggregate(steps, F.struct(s.alias("sum"), s.alias("low")), moved)["low"])
        return F.log2(F.lit(float(width))) - low / width

    # Long candidates are cut into overlapping pieces: finding a character takes time in proportion to its place.
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - width + 1, F.lit(1)), F.lit(_PIECE)),
                         lambda at: F.substring(text, at, F.lit(_PIECE + width - 1)))
    return F.when(F.length(text) < width, F.lit(0.0)).otherwise(F.array_max(F.transform(pieces, best)))


def _random(value: Column) -> Column:
    """Whether a string with letters and digits holds as much entropy as random ones of its character class."""
    def reached(width: int) -> Column:
        limit = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES.values()):
            limit = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(bits.get(width)).cast("double")).otherwise(limit)
        return let(limit, lambda least: F.when(least.isNotNull(), window_entropy(value, width) >= least).otherwise(False))

    strong = F.lit(False)
    for width in WINDOWS:
        strong = F.when(F.length(value) >= width, reached(width)).otherwise(strong)
    return F.when(value.rlike("[0-9]") & value.rlike("[A-Za-z]"), strong).otherwise(False)


def _entropy_spans(text: Column, allowed: tuple[str, ...]) -> Column:
    candidates = matches(text, "entropy", "[A-Za-z0-9+/_=-]{%d,}+" % WINDOWS[0])

    def secret(span: Column) -> Column:
        value = span["value"]
        parts = F.array_distinct(F.concat(F.array(value), F.split(value, "[+/_=-]+", -1)))
        strong = F.exists(parts, _random)
        for pattern in allowed:
            strong = ~value.rlike(pattern) & strong
        return strong

    return F.filter(candidates, secret)


def secrets(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All secrets of a text as an array of spans (kind, start, end, value, before); empty for null.

    ``assign``, ``access`` and ``hex`` follow fixed formats. ``entropy`` adds
    strings whose characters look random, unless the allow-list suppresses them;
    such a span may cover one of the others.
    """
    none = F.array().cast(SPANS)
    text = F.coalesce(text, F.lit(""))
    assign = F.filter(matches(text, "assign", ASSIGN),
                      lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 8)
    # Each kind's first test is cheap and true of every text with a match.
    return F.concat(
        F.when(text.rlike("(?i)password|passwd|secret|token|api_?key"), assign).otherwise(none),
        F.when(text.contains("AKIA"), matches(text, "access", ACCESS)).otherwise(none),
        F.when(text.rlike(HEX), matches(text, "hex", HEX)).otherwise(none),
        F.when(text.rlike("[A-Za-z0-9+/_=-]{%d}" % WINDOWS[0]), _entropy_spans(text, allowed)).otherwise(none))


def list_spans(spans: Column) -> Column:
    """The spans as text, by start and then kind."""
    return listed(spans, KINDS, by_kind=False)
