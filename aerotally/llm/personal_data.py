"""Personal data in texts: fixed patterns, and a model for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers that match a
strict pattern are always reported.  Looser candidates (numbers that look like
a card or a phone, addresses written with "(at)") are judged by weak
supervision: three labelers, one by pattern, one by gazetteer and one by the
words in front, vote on every candidate; expectation-maximisation estimates
from all votes how reliable each labeler is; and the resulting probabilities
train a logistic classifier that decides.

Candidates differ only in their votes, kind and number of digits, so the votes
of any corpus come down to a few counted rows, which is all that training reads.
Everything done to texts is a column expression.  Patterns are possessive where
no backtracking can help, which keeps them linear in the length of a text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
_STRICT = {
    # An address begins where a run of its characters begins or the last one ended.
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Nine to nineteen digits with at most two signs between them, or an address in words.
_LOOSE = (
    r"(?<![0-9+])\(?[0-9](?:[ ().-]{0,2}[0-9]){8,18}(?![0-9])"
    r"|(?<![\w.-])[\w.-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}){1,8}"
)

# Gazetteer: first digits of card issuers, and common ends of domain names.
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
DOMAIN_ENDS = ("com", "de", "edu", "es", "fr", "gov", "info", "net", "org")
# Words in front of personal data.
CONTEXT_WORDS = (
    "account", "amex", "call", "card", "cell", "contact", "credit", "e-mail", "email", "fax",
    "mail", "mastercard", "mobile", "phone", "tel", "telephone", "visa", "whatsapp",
)
CONTEXT_CHARS = 24
BLOCK_MATCHES = 128

_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
VOTES = ("by_pattern", "by_gazetteer", "by_context")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check-digit rule of card numbers."""
    backwards = F.split(F.reverse(_digits(value)), "")

    def add(total: Column, item: Column) -> Column:
        digit = item["digit"].cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(item["place"] % 2 == 1, twice).otherwise(digit)

    placed = F.filter(
        F.transform(backwards, lambda d, i: F.struct(d.alias("digit"), i.alias("place"))), lambda x: x["digit"] != ""
    )
    return F.aggregate(placed, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        plain = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
        return F.forall(plain, lambda part: (F.length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _located(text: Column, matches: Column, pattern: str) -> Column:
    """Places of the matches, from the lengths of all that lies between them.

    Matches are gone through in blocks, as growing one long array match by
    match would take a time that grows with its square.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
    none = F.array().cast(_SPAN)

    def add(seen: Column, part: Column) -> Column:
        start = seen["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(
            start.alias("start"), end.alias("end"), part["value"].alias("value"),
            F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
        )
        spans = F.when(part["value"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(span)))
        return F.struct(end.alias("end"), spans.alias("spans"))

    def add_block(seen: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(seen["end"].alias("end"), none.alias("spans")), add, lambda x: F.array(x))
        # The one-element array names the block's result, so that it is computed once.
        return F.transform(inner, lambda done: F.struct(
            done["end"].alias("end"), F.concat(seen["blocks"], F.array(done["spans"])).alias("blocks")
        ))[0]

    def places(all_parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_parts), F.lit(BLOCK_MATCHES))
        blocks = F.transform(starts, lambda first: F.slice(all_parts, first, BLOCK_MATCHES))
        start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda seen: F.flatten(seen["blocks"]))

    return F.when(F.size(matches) > 0, F.transform(F.array(parts), places)[0]).otherwise(none)


def _judged(span: Column) -> Column:
    """A loose candidate with its kind, number of digits and votes."""
    value, digits = span["value"], _digits(span["value"])
    address = value.rlike("[A-Za-z]")
    count = F.when(address, 0).otherwise(F.length(digits))
    card = count >= 12
    kind = F.when(address, "email").when(card, "card").otherwise("phone")
    pattern = (
        F.when(address, value.rlike(r"[(\[]dot[)\]]|\.\w{2,}$"))
        .when(card, _luhn(value))
        .otherwise(value.rlike(r"^\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}$"))
    )
    gazetteer = (
        F.when(address, F.lower(value).rlike(rf"\b({'|'.join(DOMAIN_ENDS)})$"))
        .when(card, digits.rlike(f"^({'|'.join(CARD_ISSUERS)})"))
        .otherwise(digits.rlike("^0[1-9]"))
    )
    context = F.lower(span["before"]).rlike(rf"\b({'|'.join(CONTEXT_WORDS)})\b")
    votes = [v.cast("int").alias(name) for v, name in zip((pattern, gazetteer, context), VOTES)]
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind"), count.alias("digits"), *votes)


def _loose(docs: DataFrame) -> DataFrame:
    """Adds ``_loose``, the judged candidates of ``_text``."""
    matched = docs.withColumn("_found", F.regexp_extract_all("_text", F.lit(_LOOSE), F.lit(0)))
    return matched.withColumn("_loose", F.transform(_located(F.col("_text"), F.col("_found"), _LOOSE), _judged)).drop("_found")


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier; a candidate above zero is personal data."""

    bias: float
    votes: tuple[float, float, float]
    address: float
    card: float

    def accepts(self, span: Column) -> Column:
        total = F.lit(self.bias)
        for weight, name in zip(self.votes, VOTES):
            total = total + span[name] * F.lit(weight)
        total = total + (span["kind"] == "email").cast("int") * F.lit(self.address)
        return total + (span["kind"] == "card").cast("int") * F.lit(self.card) > 0


def label_probabilities(counted: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes stands for personal data, by
    expectation-maximisation over how often the patterns occur."""
    width = len(VOTES)
    prior, hit, slip = 0.3, [0.8] * width, [0.2] * width
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counted:
            yes, no = prior, 1 - prior
            for vote, h, s in zip(votes, hit, slip):
                yes *= h if vote else 1 - h
                no *= s if vote else 1 - s
            likely[votes] = yes / (yes + no)
        total = sum(counted.values())
        true = sum(n * likely[v] for v, n in counted.items())
        # One imagined candidate of either kind for each vote keeps rates off 0 and 1;
        # a labeler is never taken to be worse than chance.
        prior = min(0.5, (true + 1) / (total + 2))
        for k in range(width):
            voted = sum(n * likely[v] for v, n in counted.items() if v[k])
            wrong = sum(n * (1 - likely[v]) for v, n in counted.items() if v[k])
            hit[k] = max(0.5, (voted + 0.8) / (true + 1))
            slip[k] = min(0.5, (wrong + 0.2) / (total - true + 1))
    return likely


def train_span_model(docs: DataFrame) -> SpanModel:
    """Fit the classifier to the votes on every candidate of all texts."""
    votes = (
        _loose(docs.select(F.coalesce("text", F.lit("")).alias("_text")))
        .select(F.explode("_loose").alias("span"))
        .groupBy("span.kind", *(f"span.{v}" for v in VOTES))
        .count()
        .collect()
    )
    counted: dict[tuple[int, ...], int] = {}
    for row in votes:
        pattern = tuple(row[v] for v in VOTES)
        counted[pattern] = counted.get(pattern, 0) + row["count"]
    likely = label_probabilities(counted)
    rows = [
        ((1, *(row[v] for v in VOTES), int(row["kind"] == "email"), int(row["kind"] == "card")),
         likely[tuple(row[v] for v in VOTES)], row["count"])
        for row in votes
    ]
    total = sum(n for *_, n in rows) or 1
    weights = [-3.0, 2.0, 2.0, 2.0, 0.0, 0.0]
    for _ in range(2000):
        slope = [0.01 * w for w in weights]
        for features, target, n in rows:
            score = sum(w * x for w, x in zip(weights, features))
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, score)))) - target
            for k, x in enumerate(features):
                slope[k] += n / total * error * x
        weights = [w - 0.5 * s for w, s in zip(weights, slope)]
    return SpanModel(weights[0], tuple(weights[1:4]), weights[4], weights[5])


def with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Adds ``spans`` to every row: places of personal data in ``text``.

    A span has ``start, rank`` (the kind's place in ``KINDS``), ``end`` (not
    included), ``kind`` and ``strict``; places count code points, and spans are
    in the order of these fields.  Strict spans of one kind never overlap; spans
    of the model keep clear of strict ones.  A null text has none.
    """
    found = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    found = found.withColumns(
        {f"_{kind}": F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)) for kind, pattern in _STRICT.items()}
    )

    def strict(rank: int, kind: str) -> Column:
        places = F.filter(_located(F.col("_text"), F.col(f"_{kind}"), _STRICT[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(places, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            F.lit(True).alias("strict"),
        ))

    found = found.withColumn("_strict", F.concat(*(strict(rank, kind) for rank, kind in enumerate(KINDS))))
    found = _loose(found)
    clear = F.filter("_loose", lambda s: model.accepts(s) & ~F.exists(
        F.col("_strict"), lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])
    ))
    added = F.transform(clear, lambda s: F.struct(
        s["start"].alias("start"), (F.array_position(F.lit(list(KINDS)), s["kind"]) - 1).cast("int").alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"), F.lit(False).alias("strict"),
    ))
    return found.withColumn("spans", F.array_sort(F.concat("_strict", added))).drop(
        "_text", "_strict", "_loose", *(f"_{kind}" for kind in KINDS)
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace every span in ``text`` by its kind in brackets, as in ``[EMAIL]``.

    Overlapping spans become one, named after the first.  Texts without
    personal data, null ones included, and all other columns stay as they are.
    """

    def replace(done: Column, span: Column) -> Column:
        inside = span["start"] < done["end"]
        kept = F.substring("text", done["end"] + 1, span["start"] - done["end"])
        parts = F.concat(done["parts"], F.array(kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(
            F.greatest(done["end"], span["end"]).alias("end"), F.when(inside, done["parts"]).otherwise(parts).alias("parts")
        )

    clean = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts")),
        replace,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring("text", done["end"] + 1, F.length("text"))),
    )
    return with_spans(docs, model).withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).drop("spans")
