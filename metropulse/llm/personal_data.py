"""Finding personal data in text with column functions only.

Emails, addresses, card and phone numbers follow fixed patterns and checks. For
credentials and other long codes no pattern is safe alone, so weak labelers vote
on every candidate: patterns of known keys, a gazetteer of credential words, and
the words in front. Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is, and a span classifier is trained on the
resulting probabilities; it decides by the look of the span.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run is only tried from its first character or right after the last match,
# and never given back: the matches stay the same, and no text takes more than
# linear time or deep recursion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{12,}+",
}
BASE_KINDS = ("email", "ip", "card", "phone")
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KNOWN_KEYS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}|(?:.*=)?[0-9a-f]{16,})$"
MIXED = r"(?:[0-9][A-Za-z]+){3}"
CREDENTIAL_WORDS = r"(?i)akia|pass(?:word|wd)|secret|token|api[_-]?key|ghp_|bearer"
CONTEXT = r"(?i)(?:password|passwd|pwd|secret|token|key|bearer|account|iban|card|ssn|login)\W{0,5}$"

# Votes on a candidate with its ``value`` and the text ``before`` it.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "known_key": lambda span: span["value"].rlike(KNOWN_KEYS),
    "mixed": lambda span: span["value"].rlike(MIXED),
    "long_number": lambda span: span["value"].rlike(r"^[0-9]{12,}$"),
    "credential_word": lambda span: span["value"].rlike(CREDENTIAL_WORDS),
    "context": lambda span: span["before"].rlike(CONTEXT),
}
# What the final classifier sees of a span.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "length": lambda span: F.least(F.floor(F.length(span["value"]) / 6), F.lit(8)).cast("string"),
    "digits": lambda span: F.floor(
        4 * F.length(F.regexp_replace(span["value"], "[^0-9]", "")) / F.length(span["value"])
    ).cast("string"),
    "letters": lambda span: F.concat(
        span["value"].rlike("[a-z]").cast("string"), span["value"].rlike("[A-Z]").cast("string"),
    ),
}


def _spans(kind: str) -> Column:
    """All matches of one kind as ``kind, start, end, value, before``, offsets in characters."""
    found, between = F.col(f"found_{kind}"), F.col(f"between_{kind}")
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, value: F.length(gap) + F.length(value))
    ends = F.aggregate(
        steps, F.array(F.lit(0)), lambda ends, step: F.concat(ends, F.array(F.element_at(ends, -1) + step))
    )
    return F.transform(
        F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("gap"), F.slice(ends, 2, F.size(found)).alias("end")),
        lambda m: F.struct(
            F.lit(kind).alias("kind"), (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"),
            m["value"].alias("value"), F.substring(m["gap"], -24, 24).alias("before"),
        ),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    doubled = F.transform(
        F.split(F.reverse(digits), "(?<=.)(?=.)"),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: span["value"].rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
    "card": lambda span: F.length(_digits(span["value"])).between(13, 19) & _luhn(_digits(span["value"])),
    "phone": lambda span: F.length(_digits(span["value"])).between(9, 15),
}


def _with_candidates(docs: DataFrame) -> DataFrame:
    """``doc`` (the row), ``base`` (checked spans) and ``candidates`` that touch none of them."""
    text = F.coalesce("text", F.lit(""))
    matched = docs.select(F.struct("*").alias("doc"), text.alias("text")).select("doc", *[
        column for kind, pattern in PATTERNS.items() for column in (
            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(f"found_{kind}"),
            F.split("text", pattern, -1).alias(f"between_{kind}"),
        )
    ])
    located = matched.select(
        "doc", F.concat(*[F.filter(_spans(kind), CHECKS[kind]) for kind in BASE_KINDS]).alias("base"),
        _spans("secret").alias("candidates"),
    )
    apart = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return located.select("doc", "base", apart.alias("candidates"))


def estimate_reliability(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """The chance that a span is sensitive, for each pattern of votes, by expectation-maximisation.

    Labelers are taken to err independently. They start as mostly right, and
    that belief counts like a few spans, so that a labeler is not turned round
    by scarce data.
    """
    n_labelers = len(next(iter(counts), ()))
    share, hit, false_alarm = 0.5, [0.6] * n_labelers, [0.1] * n_labelers
    chance: dict[tuple[bool, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = math.log(share), math.log(1 - share)
            for vote, h, f in zip(votes, hit, false_alarm):
                yes += math.log(h if vote else 1 - h)
                no += math.log(f if vote else 1 - f)
            chance[votes] = 1 / (1 + math.exp(min(no - yes, 700)))
        sensitive = sum(n * chance[v] for v, n in counts.items())
        other = sum(counts.values()) - sensitive
        share = (sensitive + 5) / (sensitive + other + 10)
        hit = [(sum(n * chance[v] for v, n in counts.items() if v[i]) + 6) / (sensitive + 10) for i in range(n_labelers)]
        false_alarm = [
            (sum(n * (1 - chance[v]) for v, n in counts.items() if v[i]) + 1) / (other + 10) for i in range(n_labelers)
        ]
    return chance


def train_span_classifier(docs: DataFrame) -> Callable[[Column], Column]:
    """A condition on candidate spans, learned from all candidates of ``docs``.

    Only counts per pattern of votes and features reach the driver; their
    number does not depend on the data.
    """
    span = F.col("span")
    counts = (
        _with_candidates(docs).select(F.explode("candidates").alias("span"))
        .groupBy(*[vote(span).alias(n) for n, vote in LABELERS.items()], *[look(span).alias(n) for n, look in FEATURES.items()])
        .count().collect()
    )
    votes: dict[tuple[bool, ...], int] = {}
    for row in counts:
        key = tuple(row[name] for name in LABELERS)
        votes[key] = votes.get(key, 0) + row["count"]
    chance = estimate_reliability(votes)
    sums = {name: {} for name in FEATURES}
    total = [1.0, 1.0]
    for row in counts:
        p = chance[tuple(row[name] for name in LABELERS)]
        for side, weight in enumerate((1 - p, p)):
            total[side] += weight * row["count"]
            for name in FEATURES:
                sums[name].setdefault(row[name], [1.0, 1.0])[side] += weight * row["count"]

    def is_sensitive(candidate: Column) -> Column:
        score = F.lit(math.log(total[1] / total[0]))
        for name, look in FEATURES.items():
            weights = {value: math.log(s[1] / total[1]) - math.log(s[0] / total[0]) for value, s in sums[name].items()}
            for value, weight in weights.items():
                score = score + F.when(look(candidate) == value, weight).otherwise(0.0)
        return score > 0

    return is_sensitive


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with its ``spans``.

    A span has ``kind`` (email, ip, card, phone or secret), ``start``, ``end``
    (characters, end exclusive), ``value`` and the text ``before`` it; spans are
    ordered by kind as listed, then by start. Null and empty texts have none;
    repeated rows have the same. Spans of different patterns may overlap,
    learned ones never overlap others.
    """
    is_sensitive = train_span_classifier(docs)
    return _with_candidates(docs).select("doc", F.concat("base", F.filter("candidates", is_sensitive)).alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Spans that overlap are replaced together by the first one's kind. All other
    columns, and texts without personal data, stay as they are.
    """
    spans = F.array_sort("spans", lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]))
    text = F.col("doc.text")
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, span: F.when(
            span["start"] >= done["at"],
            F.struct(span["end"].alias("at"), F.concat(
                done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                F.lit("["), F.upper(span["kind"]), F.lit("]"),
            ).alias("text")),
        ).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))),
    )
    found = find_personal_data(docs).withColumn("done", F.when(F.size("spans") > 0, done))
    clean = F.when(F.col("done").isNull(), text).otherwise(
        F.concat("done.text", F.substring(text, F.col("done.at") + 1, F.length(text)))
    )
    return found.select(*[clean.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
