"""Quality rules: one table of thresholds compiled into a single projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingroute.llm.text import let, words

#: Very common short words of English, French, German and Spanish; running prose is full of them.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on "
    "de la le et les des en un du une que est pour qui dans "
    "der die und den von zu das mit sich des auf ist im dem nicht "
    "el los y del se las por con no su para es al lo como"
).split()
#: The languages of :data:`STOP_WORDS`; texts in others can't be judged by them.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")

#: feature -> (lowest, highest) value a document may have; None leaves that side open.
RULES: dict[str, tuple[float | None, float | None]] = {
    "n_words": (50, None),
    "mean_word_length": (2, 14),
    "symbols_per_word": (None, 0.2),
    "shouts_per_word": (None, 0.3),
    "stop_words_per_word": (0.04, None),
    "repeated_words_per_word": (None, 0.5),
    "repeated_lines_per_line": (None, 0.4),
}


_PLACE_BITS = 24


def _covered_by_repeats(tokens: Column) -> Column:
    """Words covered by a three-word window that occurs at least twice in the text."""
    grams = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), lambda i: F.xxhash64(
        F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))

    def starts(gram: Column, places: Column) -> Column:
        def same(place: Column, other: Column) -> Column:
            return F.get(gram, place) == F.get(gram, other)
        return F.sort_array(F.filter(F.transform(places, lambda place, i: F.when(
            same(place, F.get(places, i - 1)) | same(place, F.get(places, i + 1)), place)),
            lambda at: at.isNotNull()))

    def covered(at: Column) -> Column:
        widths = F.transform(at, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - a, F.lit(3))))
        return F.aggregate(widths, F.lit(0), lambda total, w: total + w)

    def by_hash(gram: Column, different: Column) -> Column:
        # Longs sort faster than structs: the upper bits hold the window's hash, the lower ones its place. That needs
        # room for all places, and no two different windows with equal upper bits, as they could part equal ones.
        upper = F.transform(gram, lambda g: F.shiftright(g, _PLACE_BITS))
        packed = F.transform(gram, lambda g, i: F.shiftleft(F.shiftright(g, _PLACE_BITS), _PLACE_BITS) + i)
        whole = F.transform(gram, lambda g, i: F.struct(g.alias("hash"), i.alias("place")))
        fits = (F.size(gram) <= 1 << _PLACE_BITS) & (F.size(F.array_distinct(upper)) == different)
        return F.when(fits, F.transform(F.sort_array(packed), lambda p: p.bitwiseAND(
            F.lit((1 << _PLACE_BITS) - 1)).cast("int"))).otherwise(
            F.transform(F.sort_array(whole), lambda w: w["place"]))

    def counted(gram: Column) -> Column:
        return let(F.size(F.array_distinct(gram)), lambda different: F.when(different == F.size(gram), F.lit(0)).otherwise(
            let(by_hash(gram, different), lambda places: let(starts(gram, places), covered))))

    return F.when(F.size(tokens) < 4, F.lit(0)).otherwise(let(grams, counted))


def measure(docs: DataFrame, text: str = "text", lang: str = "lang", quality: str = "quality") -> DataFrame:
    """``docs`` with a struct ``quality`` of counts over the whole text of each row (null counts as empty).

    A column of that name is replaced; name the struct otherwise to keep it.

    ``n_stop_words`` is null unless column ``lang`` names a language of the stop words, such as ``en`` or ``en-GB``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    listed = F.lower(F.regexp_extract(F.col(lang), "^[A-Za-z]+", 0)).isin(*STOP_WORD_LANGUAGES) if (
        lang in docs.columns) else F.lit(False)

    def counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count(body, F.lit("!!")).cast("long").alias("n_shouts"),
            F.when(listed, F.size(F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS)))).cast("long").alias(
                "n_stop_words"),
            _covered_by_repeats(tokens).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike("[^ \\t-\\r]"))
    line_counts = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    return docs.withColumn(quality, F.struct(let(words(body), counts).alias("w"), line_counts.alias("l"))).withColumn(
        quality, F.struct(f"{quality}.w.*", f"{quality}.l.*"))


def verdict(rules: dict[str, tuple[float | None, float | None]] | None = None, quality: str = "quality") -> Column:
    """True for rows that stay within every threshold of ``rules``; a feature that can't be judged breaks none."""
    q = F.col(quality)
    n, lines = F.greatest(q["n_words"], F.lit(1)), F.greatest(q["n_lines"], F.lit(1))
    features = {
        "n_words": q["n_words"],
        "mean_word_length": q["word_chars"] / n,
        "symbols_per_word": q["n_symbols"] / n,
        "shouts_per_word": q["n_shouts"] / n,
        "stop_words_per_word": q["n_stop_words"] / n,
        "repeated_words_per_word": q["n_repeat_words"] / n,
        "repeated_lines_per_line": q["n_dup_lines"] / lines,
    }
    kept = F.lit(True)
    for name, (low, high) in (RULES if rules is None else rules).items():
        if low is not None:
            kept = kept & F.coalesce(features[name] >= low, F.lit(True))
        if high is not None:
            kept = kept & F.coalesce(features[name] <= high, F.lit(True))
    return kept


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns unchanged whatever their names."""
    counts = "quality" + "_" * max(map(len, docs.columns))  # longer than any name in use
    return measure(docs, text, quality=counts).where(verdict(quality=counts)).drop(counts)
