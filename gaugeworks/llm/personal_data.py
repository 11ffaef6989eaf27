"""Personal data in texts by weak supervision, with DataFrame functions only.

Plain patterns propose spans. Four labelers vote on each: its form, lists of known
values, words before it, and its edges. Expectation-maximisation over the counted
vote patterns estimates how reliable each labeler is, and the soft labels train a
naive Bayes classifier of spans. Spans of the strict patterns always count; the
classifier decides on the looser ones.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# A start is tied to the edge of a run of characters, so that long runs cost linear time;
# looking back after the first character is cheaper than before it.
_LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9].)(?<![0-9][ -].)(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    "card": r"[0-9](?<![0-9+].)(?<![0-9][ -].)(?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
    "phone": r"[0-9(](?<![0-9+.()-].)(?<!\+[0-9]{1,3}[ -].)"
             r"(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9.-])",
}
#: What a text must hold for a pattern to match; cheaper to look for.
_NEEDS = {(True, "email"): ("@",), (True, "phone"): ("+",), (False, "email"): ("(at", "[at")}
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Common top-level domains, card issuer prefixes, first octets of public addresses and country codes.
KNOWN = {
    "email": r"(?i)\b(com|org|net|edu|gov|info|io|eu|us|uk|de|fr|es|it|ch|at|be|nl|pl|pt|se|ca|au|jp|br|mx)$",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "ip": r"^(?!0\.|127\.|2[2-5][0-9]\.)",
    "phone": r"^\+(1|7|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^\(?[2-9]",
}
#: Words that announce each kind.
CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|correo|courriel|adresse)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|karte|carte|tarjeta)\b",
    "ip": r"(?i)\b(ip|host|server|client|address|login)\b",
    "phone": r"(?i)\b(phone|call|tel|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b",
}
FEATURES = ("form", "known", "cue", "edges", "size")


def find_spans(text: Column, pattern: str) -> Column:
    """``start, end, match`` of each match, in characters from 0, end exclusive."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.from_json(F.lit('{"at": 0, "out": []}'),
                       "at int, out array<struct<start: int, end: int, match: string>>")
    span = lambda s, x: F.struct((s["at"] + F.length(x["gap"])).alias("start"),
                                 (s["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                                 x["match"].alias("match"))
    found = F.aggregate(F.filter(pairs, lambda x: x["match"].isNotNull()), none,
                        lambda s, x: F.struct(span(s, x)["end"].alias("at"),
                                              F.concat(s["out"], F.array(span(s, x))).alias("out")),
                        lambda s: s["out"])
    return F.when(text.rlike(pattern), found)


def luhn(number: Column) -> Column:
    """Whether the digits of ``number`` pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    doubled = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0


def _of_kind(choices: dict[str, Column], default) -> Column:
    kind = F.col("kind")
    return F.coalesce(*[F.when(kind == KINDS.index(k), c) for k, c in choices.items()], F.lit(default))


def _proposal(kind: int, strict: bool):
    """Adds to a span its kind and what stands around it."""
    text = F.col("text")
    return lambda x: F.struct(
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), x["start"].alias("start"),
        x["end"].alias("end"), x["match"].alias("match"),
        F.substring(text, F.greatest(x["start"] - 39, F.lit(1)), F.least(x["start"], F.lit(40))).alias("before"),
        F.substring(text, x["end"] + 1, F.lit(1)).alias("after"))


def candidates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with each of its proposed spans and their
    votes, at least one row a document. ``row`` tells documents apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digit, found = F.col("text").rlike("[0-9]"), []
    for strict, patterns in ((True, STRICT), (False, LOOSE)):
        for kind, pattern in patterns.items():
            spans = find_spans(F.col("text"), pattern)
            needs = [F.contains("text", F.lit(x)) for x in _NEEDS.get((strict, kind), ())] or [F.col("digit")]
            spans = F.when(reduce(Column.__or__, needs), spans)
            found.append(F.transform(F.coalesce(spans, F.array()), _proposal(KINDS.index(kind), strict)))
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"), digit.alias("digit"))
            .select("row", "doc_id", F.xxhash64("text").alias("text_hash"), F.explode_outer(F.concat(*found)).alias("c"))
            .select("row", "doc_id", "text_hash", "c.*"))
    match = F.col("match")
    digits = F.length(F.regexp_replace(match, "[^0-9]", ""))
    form = _of_kind({"email": F.lit(True), "ip": match.rlike(rf"^({_OCTET}\.){{3}}{_OCTET}$"), "card": luhn(match),
                     "phone": digits.between(8, 15)}, False)
    edges = ~F.coalesce(F.col("before").rlike(r"[\p{L}\p{N}]$") | F.col("after").rlike(r"[\p{L}\p{N}]"), F.lit(False))
    known = _of_kind({k: match.rlike(p) for k, p in KNOWN.items()}, False)
    cue = _of_kind({k: F.col("before").rlike(p) for k, p in CUES.items()}, False)
    return (rows.withColumn("form", form.cast("int")).withColumn("known", known.cast("int"))
            .withColumn("cue", cue.cast("int")).withColumn("edges", edges.cast("int"))
            .withColumn("size", F.least(F.floor(F.length("match") / 4), F.lit(9)).cast("int"))
            .withColumn("base", F.col("strict") & (F.col("form") == 1))
            .drop("match", "before", "after"))


def _class_shares(patterns: list[dict], names: tuple[str, ...]) -> dict:
    """Log odds of each feature value between the classes, by soft labels ``p``."""
    seen, total = defaultdict(lambda: [1.0, 1.0]), [1.0, 1.0]
    for x in patterns:
        for c, share in enumerate((1 - x["p"], x["p"])):
            total[c] += share * x["n"]
            for f in names:
                seen[f, x[f]][c] += share * x["n"]
    odds = {key: math.log(yes / (total[1] + 2)) - math.log(no / (total[0] + 2)) for key, (no, yes) in seen.items()}
    return odds | {"prior": math.log(total[1] / total[0])}


def _log_odds(odds: dict, x: dict, names: tuple[str, ...]) -> float:
    return odds["prior"] + sum(odds.get((f, x[f]), 0.0) for f in names)


def learn(patterns: list[dict], rounds: int = 30) -> dict:
    """Naive Bayes log odds from counted vote patterns of one kind (``n`` spans each).

    Soft labels start as the share of votes in favour. Each round estimates the
    labelers' reliabilities from them and the labels from those again.
    """
    votes = FEATURES[:4]
    for x in patterns:
        x["p"] = (0.05 + 0.9 * sum(x[v] for v in votes) / len(votes)) if x["form"] else 0.05
    for _ in range(rounds):
        odds = _class_shares(patterns, votes)
        for x in patterns:
            x["p"] = 1 / (1 + math.exp(-max(-30, min(30, _log_odds(odds, x, votes)))))
    return _class_shares(patterns, FEATURES)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` as ``doc_id, text_hash, base, spans``: arrays of
    ``kind`` (place in :data:`KINDS`), ``start``, ``end``, sorted, of the strict spans and of
    all. Null texts count as empty. Looser spans need a likely class and no overlap
    with a strict one is looked for: one text part may carry two kinds."""
    found = stored(candidates(docs), "span-candidates")
    counts = found.where("kind is not null").groupBy("kind", *FEATURES).count().collect()
    added = F.lit(False)
    for k in range(len(KINDS)):
        patterns = [r.asDict() | {"n": r["count"]} for r in counts if r["kind"] == k]
        if patterns:
            odds = learn(patterns)
            score = F.lit(odds["prior"])
            for f in FEATURES:
                values = [(v, o) for (g, v), o in ((x, o) for x, o in odds.items() if x != "prior") if g == f]
                score = score + F.coalesce(*[F.when(F.col(f) == v, F.lit(o)) for v, o in values], F.lit(0.0))
            added = added | ((F.col("kind") == k) & (score > 0))
    keep = F.col("base") | (~F.col("strict") & (F.col("form") == 1) & added)
    span = F.struct("kind", "start", "end")
    # collect_list leaves out the nulls of spans that don't count.
    return (found.groupBy("row", "doc_id", "text_hash")
            .agg(F.sort_array(F.collect_list(F.when(F.col("base"), span))).alias("base"),
                 F.sort_array(F.collect_list(F.when(keep, span))).alias("spans")).drop("row"))


def span_text(spans: str) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in
    ``<email>``. Where spans overlap, the first one names the place. Other rows and
    columns stay as they are."""
    found = (find_personal_data(docs).where("size(spans) > 0")
             .select("text_hash", F.sort_array(F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("found_spans"))
             .dropDuplicates(["text_hash"]).withColumnRenamed("text_hash", "found_hash"))
    names, start = F.array(*[F.lit(f"<{k}>") for k in KINDS]), F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda s, x: F.when(x["start"] < s["at"], F.struct(
        F.greatest(s["at"], x["end"]).alias("at"), s["out"].alias("out"))).otherwise(F.struct(
            x["end"].alias("at"),
            F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, x["start"] - s["at"]), F.get(names, x["kind"])).alias("out")))
    masked = F.aggregate("found_spans", start, step,
                         lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return (docs.join(found, F.xxhash64("text") == F.col("found_hash"), "left")
            .withColumn("text", F.when(F.col("found_spans").isNull(), F.col("text")).otherwise(masked))
            .select(*docs.columns))
