"""Find personal data by weak supervision, with built-in functions only.

Four kinds are defined by fixed patterns and are always reported. Credentials have no fixed form:
any long opaque string can be one, and any string that is assigned to a word like password. Labelers (a pattern, a gazetteer of the words before, and the
context) vote on each such string; expectation-maximisation estimates from their agreement alone how
reliable each is, and the resulting soft labels train the classifier that decides.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import read, stored

# The look-behinds let a match begin only where the leftmost match can begin, and possessive
# quantifiers never step back, so that long runs of letters or digits take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this character has no match; checking it first saves the pattern.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}+"
CREDENTIAL_WORDS = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key",
                    "auth", "bearer", "credential", "private_key")
#: What is assigned to a credential word: up to the closing quote, or else without the punctuation after it. The short
#: look-behind comes first, as it rules out most places at little cost.
ASSIGNED = (r"(?<=[=:\s\"'])(?<=[=:]\s?[\"']?)(?i:(?<=(?:" + "|".join(CREDENTIAL_WORDS) + r")[\"']?\s?[=:]\s?[\"']?))"
            r"(?:(?<=[\"'])[^\s\"']{4,}+(?=[\"'])|[^\s\"',;]{3,}[^\s\"',;.:!?)\]}>])")
CONTEXT_CHARS = 24


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of each match, leftmost first, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,value:string>>").alias("spans"))
    pairs = F.filter(F.arrays_zip(found.alias("value"), gaps.alias("gap")),
                     lambda x: x["value"].isNotNull())
    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))
    return F.aggregate(pairs, begin, step, lambda seen: seen["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.reverse(_digits(value))
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda sum_, i: sum_ + F.when(
        i % 2 == 1, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(sum(divmod(2 * d, 10))) for d in range(10)]),
                     F.substring(digits, i, F.lit(1)).cast("int") + 1)))
    return total % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(IP_PARTS),
    "card": _luhn,
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def base_spans(text: Column, kind: str) -> Column:
    """(start, end) of each valid match of one of the fixed kinds."""
    spans = F.transform(F.filter(_matches(text, PATTERNS[kind]), lambda s: VALID[kind](s["value"])),
                        lambda s: F.struct(s["start"], s["end"]))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return spans if NEEDS[kind] is None else F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(none)


#: Votes of the labelers and features of the classifier, from a candidate's value and the text before.
LABELERS = {
    "hex_form": lambda value, before: value.rlike("^(?:[0-9a-f]{2}){16,}$|^(?:[0-9A-F]{2}){16,}$"),
    "credential_word": lambda value, before: F.lower(before).rlike(
        "(?:" + "|".join(CREDENTIAL_WORDS) + r")[^A-Za-z]{0,4}$"),
    "assigned": lambda value, before: before.rlike(r"[=:]\s?[\"']?$"),
}
FEATURES = {
    "length": lambda value, before: F.least(F.floor(F.length(value) / 8), F.lit(8)),
    "digit_share": lambda value, before: F.floor(4 * F.length(_digits(value)) / F.length(value)),
    "both_cases": lambda value, before: (value.rlike("[a-z]") & value.rlike("[A-Z]")).cast("long"),
    "follows": lambda value, before: F.when(before.rlike(r"[=:]\s?[\"']?$"), 2).when(
        before.rlike(r"[A-Za-z]\s$"), 1).otherwise(0),
}


def _candidates(text: Column) -> Column:
    def described(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                             F.least(s["start"], F.lit(CONTEXT_CHARS)))
        return F.struct(s["start"], s["end"],
                        *[f(s["value"], before).cast("int").alias(n) for n, f in LABELERS.items()],
                        *[f(s["value"], before).cast("int").alias(n) for n, f in FEATURES.items()])
    return F.transform(_matches(text, f"{ASSIGNED}|{OPAQUE}"), described)


def estimate_reliability(patterns: Sequence[Row | dict], rounds: int = 50) -> tuple[float, dict, dict]:
    """Expectation-maximisation over vote patterns, each with its count ``n``.

    Returns the share of true candidates and, per labeler, how often it votes for true and for
    false ones. The start assumes that labelers are right more often than not.
    """
    prior, hit, miss = 0.5, dict.fromkeys(LABELERS, 0.8), dict.fromkeys(LABELERS, 0.2)
    for _ in range(rounds):
        soft = [posterior(p, prior, hit, miss) for p in patterns]
        yes = sum(p["n"] * s for p, s in zip(patterns, soft))
        no = sum(p["n"] * (1 - s) for p, s in zip(patterns, soft))
        prior = (yes + 1) / (yes + no + 2)
        hit = {k: (1 + sum(p["n"] * s * p[k] for p, s in zip(patterns, soft))) / (yes + 2) for k in LABELERS}
        miss = {k: (1 + sum(p["n"] * (1 - s) * p[k] for p, s in zip(patterns, soft))) / (no + 2)
                for k in LABELERS}
    return prior, hit, miss


def posterior(votes: Row | dict, prior: float, hit: dict, miss: dict) -> float:
    """How likely a candidate with these votes is true."""
    odds = math.log(prior / (1 - prior)) + sum(
        math.log(hit[k] / miss[k]) if votes[k] else math.log((1 - hit[k]) / (1 - miss[k])) for k in LABELERS)
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def train_classifier(patterns: Sequence[Row | dict]) -> tuple[float, dict[str, dict[int, float]]]:
    """Bias and log-odds per feature value, learnt from soft labels.

    ``patterns`` counts the candidates (``n``) by votes and feature values. Both take few values, so
    this table has at most a few thousand rows however many candidates there are.
    """
    prior, hit, miss = estimate_reliability(patterns)
    soft = [(p, p["n"] * posterior(p, prior, hit, miss), p["n"]) for p in patterns]
    yes, all_ = sum(s for _, s, _ in soft), sum(n for *_, n in soft)
    no = all_ - yes
    weights: dict[str, dict[int, float]] = {}
    for name in FEATURES:
        values = {p[name] for p in patterns}
        weights[name] = {v: math.log(
            (sum(s for p, s, _ in soft if p[name] == v) + 1) / (yes + len(values))
            / ((sum(n - s for p, s, n in soft if p[name] == v) + 1) / (no + len(values)))) for v in values}
    return math.log((yes + 1) / (no + 1)), weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in each document, by code points with the end excluded.

    Returns the id and ``spans``, an array of (start, end, kind) by start and then kind: email, ip, card
    and phone by their patterns, and credential where the classifier finds one. A null or empty text has
    none. Each row of ``docs`` gives one row, repeated ones too; an empty table gives an empty result.
    """
    text = F.coalesce(text_col, F.lit(""))
    found = stored(docs.select(F.col(id_col).alias("id"), *[base_spans(text, k).alias(k) for k in PATTERNS],
                               _candidates(text).alias("opaque")), "candidate-spans")
    names = [*LABELERS, *FEATURES]
    patterns = (found.select(F.explode("opaque").alias("c")).groupBy(*[F.col(f"c.{n}").alias(n) for n in names])
                .agg(F.count("*").alias("n")).collect())
    bias, weights = train_classifier(patterns)

    def is_credential(c: Column) -> Column:
        score = F.lit(bias)
        for name, by_value in weights.items():
            if by_value:
                table = F.create_map(*[F.lit(x) for pair in by_value.items() for x in pair])
                score = score + table[c[name]]
        return score > 0
    kinds = [*PATTERNS, "credential"]
    found = found.withColumn("credential", F.filter("opaque", is_credential))
    def tagged(place: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"),
                                                    s["end"].alias("end"), F.lit(kind).alias("kind")))
    spans = F.array_sort(F.concat(*[tagged(i, k) for i, k in enumerate(kinds)]))
    return found.select(F.col("id").alias(id_col), F.transform(
        spans, lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read(spark, root, "documents"))
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    def of(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)
    base = F.filter("spans", lambda s: s["kind"] != "credential")
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
