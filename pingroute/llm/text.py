"""Column expressions over whole texts, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingroute.session import work_dir

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The text's words (runs of other characters than :data:`SPACES`); empty for null or blank texts."""
    def cut(core: Column) -> Column:
        flat = F.replace(core, F.lit("\n"), F.lit(" "))
        # Splitting at a single character is several times faster than at a pattern, and most texts allow it.
        plain = ~flat.contains("  ")
        for space in SPACES.replace(" ", "").replace("\n", ""):
            plain = plain & ~flat.contains(space)
        return (F.when(core == "", F.array().cast("array<string>")).when(plain, F.split(flat, " ", -1))
                .otherwise(F.split(core, "[ \\t-\\r]+", -1)))
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)), cut)


def word_count(text: Column) -> Column:
    """Number of words of the text; 0 for null."""
    return F.size(words(text)).cast("long")


def sent_if_small(df: DataFrame, values: Column | None = None, most: int = 10_000) -> DataFrame:
    """``df``, to be sent to all tasks of a join if it is small; the other side then needs no shuffle.

    Small tables hold at most ``most`` rows and, if ``values`` counts those of a row, at most as many values.
    """
    size = df.agg(F.sum(F.lit(1) if values is None else F.greatest(values, F.lit(1)))).first()[0]
    return F.broadcast(df) if (size or 0) <= most else df


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's checkpoint folder, so that later steps don't repeat its work."""
    work_dir(df.sparkSession)
    return df.checkpoint()
