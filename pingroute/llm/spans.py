"""Positions of regular-expression matches, in code points, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pingroute.llm.text import let

SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"
_CHUNK = 256
_PIECE = 512


def _totals(numbers: Column) -> Column:
    grown = F.aggregate(numbers, F.array(F.lit(0).cast("long")),
                        lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    return F.slice(grown, 2, F.greatest(F.size(numbers), F.lit(0)))


def running_totals(numbers: Column) -> Column:
    """Running totals of an array of longs; built in chunks, so that very long arrays stay cheap."""
    def joined(parts: Column) -> Column:
        ends = _totals(F.transform(parts, lambda p: F.element_at(p, -1)))
        return let(ends, lambda e: F.flatten(F.transform(parts, lambda p, i: F.transform(
            p, lambda n: n + F.when(i == 0, F.lit(0).cast("long")).otherwise(F.get(e, i - 1))))))

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_CHUNK))
    chunks = F.transform(starts, lambda at: _totals(F.slice(numbers, at, _CHUNK)))
    return F.when(F.size(numbers) > 0, let(chunks, joined)).otherwise(F.array().cast("array<bigint>"))


def matches(text: Column, kind: str, pattern: str, context: int = 64) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` as an array of spans.

    Positions count code points from 0, ends are exclusive. ``before`` holds up
    to ``context`` (512 at most) characters of the text before the match,
    earlier matches included. The text is cut at its matches, so positions
    follow from the lengths of the parts.
    """
    assert context <= _PIECE

    def before(pieces: Column, start: Column) -> Column:
        # Finding a character takes time in proportion to its place, so it is looked up in a short piece of the text.
        at = F.floor(start / _PIECE).cast("int")
        return F.right(F.concat(F.coalesce(F.get(pieces, at - 1), F.lit("")), F.left(
            F.coalesce(F.get(pieces, at), F.lit("")), (start % _PIECE).cast("int"))), F.lit(context))

    def located(found: Column, ends: Column, pieces: Column) -> Column:
        return F.transform(found, lambda v, i: let(F.get(ends, i) - F.length(v), lambda start: F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), F.get(ends, i).alias("end"),
            v.alias("value"), before(pieces, start).alias("before"))))

    def cut(found: Column) -> Column:
        def placed(gaps: Column) -> Column:
            lengths = F.transform(found, lambda v, i: (F.length(v) + F.length(F.get(gaps, i))).cast("long"))
            pieces = F.regexp_extract_all(text, F.lit("(?s).{1,%d}+" % _PIECE), F.lit(0))
            return let(lengths, lambda n: let(running_totals(n), lambda ends: let(
                pieces, lambda p: located(found, ends, p))))
        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), placed)).otherwise(F.array().cast(SPANS))

    none = F.array().cast(SPANS)
    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), cut).cast(SPANS), none)


def masked(text: Column, pattern: str, keep: Column | None, mask: str) -> Column:
    """``text`` with the matches of ``pattern`` replaced by ``mask``; ``keep(value)`` decides which are genuine."""
    def cut(found: Column) -> Column:
        # No match follows the last gap.
        return let(F.split(text, pattern, -1), lambda gaps: F.array_join(F.transform(gaps, lambda g, i: F.concat(
            g, F.when(F.get(found, i).isNull(), F.lit("")).when(keep(F.get(found, i)), F.lit(mask)).otherwise(
                F.get(found, i)))), ""))
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, cut(found)).otherwise(text))


def listed(spans: Column, kinds: list[str], by_kind: bool) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start then kind, or by kind then start."""
    def key(s: Column) -> Column:
        place = F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"])
        first, second = (place, s["start"]) if by_kind else (s["start"], place)
        return F.struct(first.alias("a"), second.alias("b"), s["end"].alias("c"), s["kind"].alias("d"),
                        s["start"].alias("e"))
    ordered = F.array_sort(F.transform(spans, key))
    return F.array_join(F.transform(ordered, lambda k: F.concat_ws(":", k["d"], k["e"], k["c"])), ",")
