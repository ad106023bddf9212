"""Personal data: fixed formats, and further identifiers found by bootstrapping from the contexts of known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingroute.llm.spans import SPANS, listed, masked, matches
from pingroute.llm.text import let, sent_if_small, settled

KINDS = ["email", "ip", "card", "phone", "learned"]
#: A match starts where a run of its first characters starts or the previous match ended: starts further inside can't
#: match either, and trying them would take time in the square of the run's length.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What a learned identifier may look like: one word with at least four digits, or with an at sign.
IDENTIFIER = r"(?<![^\x20\t-\r])(?=[^\x20\t-\r]{0,80}(?:@|[0-9][^0-9\x20\t-\r]?[0-9][^0-9\x20\t-\r]?[0-9][^0-9\x20\t-\r]?[0-9]))[^\x20\t-\r]{5,80}+(?![^\x20\t-\r])"
#: An identifier before another one, up to the end of its word: in a context, it counts as a word of its own.
EARLIER = rf"(?:{CARD}|{PHONE}|{EMAIL}|{IP})[^\x20\t-\r]*+|{IDENTIFIER}"
#: Characters before an identifier that are searched for its context: room for two identifiers.
CONTEXT = 192

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _is_card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.length(d).between(13, 19) & F.when(
        F.length(d) <= 19, F.call_function("luhn_check", d)).otherwise(False))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


#: kind -> (test that all texts with a match pass, pattern, test of a match)
FORMATS = {
    "email": (lambda t: t.contains("@"), EMAIL, lambda v: F.lit(True)),
    "ip": (lambda t: t.rlike(r"[0-9]\.[0-9]"), IP, _is_ip),
    "card": (lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), CARD, _is_card),
    "phone": (lambda t: t.rlike(r"\+[0-9]"), PHONE, _is_phone),
}


def known(text: Column) -> Column:
    """Spans of the fixed formats (email, ip, card, phone); empty for null."""
    text = F.coalesce(text, F.lit(""))

    def genuine(kind: str) -> Column:
        may, pattern, ok = FORMATS[kind]
        return F.when(may(text), F.filter(matches(text, kind, pattern, CONTEXT), lambda s: ok(s["value"]))).otherwise(
            F.array().cast(SPANS))
    return F.concat(*[genuine(kind) for kind in FORMATS])


def _unknown(text: Column, spans: Column) -> Column:
    """Spans that look like identifiers and touch none of ``spans``."""
    def free(s: Column) -> Column:
        return ~F.exists(spans, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return F.when(text.rlike("@|[0-9].?[0-9].?[0-9].?[0-9]"), F.filter(matches(text, "learned", IDENTIFIER, CONTEXT), free)
                  ).otherwise(F.array().cast(SPANS))


def _context(before: Column) -> Column:
    """The last two words before an identifier, lower case; one where the text has no more, null where it has none.

    Earlier identifiers all count as the same word, so that fields of a record have a context whatever precedes them.
    """
    return F.nullif(F.lower(F.regexp_extract(
        F.regexp_replace(before, EARLIER, "<id>"),
        r"((?:[^\x20\t-\r]++[\x20\t-\r]++)?[^\x20\t-\r]++)[\x20\t-\r]*+$", 1)), F.lit(""))


def learn(mentions: DataFrame, support: int = 5, confidence: float = 0.8) -> DataFrame:
    """Contexts that reliably introduce identifiers, learnt from ``mentions`` (context, value, seed).

    The graph joins each context with the different identifiers seen in it.
    Known ones weigh 1 at first, the others 0. In every round, the contexts with
    at least ``support`` identifiers and a mean weight of ``confidence`` are
    learnt with that weight as their trust, and pass it on to their identifiers.
    The rounds end when one learns nothing new. All counts are of distinct pairs,
    so a frequent context or identifier is summed before it is shuffled.
    """
    edges = mentions.where("context is not null").groupBy("context", "value").agg(
        F.max(F.col("seed").cast("double")).alias("weight"))
    # Contexts of a single identifier can neither be learnt nor teach.
    wide = edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    weights = settled(edges.join(wide, "context").select("context", "value", "weight"))
    learnt = None
    while True:
        trusted = weights.groupBy("context").agg(F.avg("weight").alias("trust")).where(F.col("trust") >= confidence)
        new = settled(trusted if learnt is None else trusted.join(learnt, "context", "left_anti"))
        if new.isEmpty():
            return new if learnt is None else learnt
        learnt = new if learnt is None else settled(learnt.union(new))
        best = weights.join(new, "context").groupBy("value").agg(F.max("trust").alias("best"))
        weights = settled(weights.join(best, "value", "left").select(
            "context", "value", F.greatest("weight", "best").alias("weight")))


def find(docs: DataFrame, text: str = "text", support: int = 5, confidence: float = 0.8) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``found``: all personal data of the row as an array of spans.

    Kind ``learned`` marks identifiers of no fixed format that stand in a learnt
    context (see :func:`learn`). Rows with a null or empty text have no spans.
    """
    rest = [c for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = settled(docs.select(*[F.col(f"`{c}`") for c in rest], let(known(body), lambda k: F.struct(
        k.alias("known"), _unknown(body, k).alias("unknown"))).alias("_found"), F.xxhash64(body).alias("_row")))
    seen = scanned.select("_row", F.explode(F.concat("_found.known", "_found.unknown")).alias("s")).select(
        "_row", "s", _context(F.col("s.before")).alias("context"), F.col("s.value").alias("value"),
        (F.col("s.kind") != "learned").alias("seed"))
    trusted = learn(seen, support, confidence).select("context")
    learned = sent_if_small(settled(
        seen.where("not seed").join(trusted, "context").groupBy("_row").agg(F.collect_set("s").alias("_learned"))), F.size("_learned"))
    return scanned.join(learned, "_row", "left").select(*[F.col(f"`{c}`") for c in rest], F.concat(
        "_found.known", F.coalesce("_learned", F.array().cast(SPANS))).alias("found"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in angle brackets.

    Other columns stay unchanged whatever their names.
    """
    key, body = F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.col(f"_doc.`{text}`")
    learned = (find(docs.select(key.alias("_key"), F.col(text).alias("_text")), "_text")
               .select("_key", F.transform(F.filter("found", lambda s: s["kind"] == "learned"), lambda s: s["value"])
                       .alias("_values")).where(F.size("_values") > 0).groupBy("_key")
               .agg(F.flatten(F.collect_set("_values")).alias("_values")))

    def without(t: Column, kind: str) -> Column:
        may, pattern, ok = FORMATS[kind]
        return let(t, lambda t: F.when(may(t), masked(t, pattern, ok, f"<{kind}>")).otherwise(t))

    clean = body
    for kind in FORMATS:
        clean = without(clean, kind)
    clean = F.aggregate(F.coalesce("_values", F.array().cast("array<string>")), clean,
                        lambda t, value: F.replace(t, value, F.lit("<id>")))
    whole = docs.select(key.alias("_key"), F.struct("*").alias("_doc"))
    return (whole.join(sent_if_small(settled(learned), F.size("_values")), "_key", "left")
            .select(*[clean.alias(c) if c == text else F.col(f"_doc.`{c}`") for c in docs.columns]))


def list_spans(spans: Column) -> Column:
    """The spans as text, by kind and then start."""
    return listed(spans, KINDS, by_kind=True)
