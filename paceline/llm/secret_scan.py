"""Secret scans: credentials found by pattern and by the look of their characters.

Two kinds of evidence are reported as spans of each text:

* patterns: assignments to password-like names (``assign``), access key ids
  (``access``) and long hexadecimal strings (``hex``);
* statistics (``random``): two character Markov models, one of random strings
  and one of ordinary identifiers and words, are compared on every long token.
  A token far likelier under the first is reported, whatever surrounds it.

The models are tables of transition counts over a bounded, labelled sample:
pattern matches are the random strings, other tokens the ordinary ones. All
work is done by built-in functions, so a scan is one pass without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.arrays import let, running
from paceline.llm.sampling import sample_by

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs that are too short never match a longer count, and no match can start inside
# a longer run, so these give the same spans as matching any length and dropping short ones.
ACCESS = r"(AKIA[A-Z0-9]{12,})"
HEX = r"([0-9a-f]{32,})"
TOKEN = r"([A-Za-z0-9+/_=-]{20,})"
MIN_ASSIGNED = 8
KINDS = ("assign", "access", "hex", "random")
CODES = 128  # ASCII; tokens hold no other characters


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, value), in code points, end exclusive.

    ``value`` is the pattern's one group, which ends where the match ends.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    advance = F.zip_with(between, whole, lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
    spans = F.zip_with(whole, running(advance, F.lit(0).cast("bigint"), lambda a, b: a + b), lambda match, end:
                       F.struct((end - F.length(match)).alias("start"), end.alias("end")))
    valued = F.zip_with(spans, F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda span, value:
                        F.struct(span["start"].alias("start"), span["end"].alias("end"), value.alias("value")))
    none = F.lit(None).cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.coalesce(F.when(text.rlike(pattern), valued).otherwise(none), F.array().cast(
        "array<struct<start:bigint,end:bigint,value:string>>"))


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.ascii(c))


def transition_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character transition: random strings over ordinary ones.

    samples: ``value`` (a token of ASCII characters) and ``random`` (true for
    random strings). Entry a * 128 + b is the ratio for b after a. The result
    has 16,384 numbers, however many samples there are.
    """
    codes = _codes(F.col("value"))
    pairs = let(codes, lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1),
                                            lambda a, b: a * CODES + b))
    counted = (samples.where((F.length("value") > 1) & F.col("random").isNotNull())
               .select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect())
    counts = {flag: [0.5] * (CODES * CODES) for flag in (True, False)}
    for row in counted:
        if 0 <= row["pair"] < CODES * CODES:
            counts[row["random"]][row["pair"]] += row["count"]
    ratios = []
    for first in range(0, CODES * CODES, CODES):
        totals = {flag: sum(counts[flag][first:first + CODES]) for flag in counts}
        ratios += [math.log(counts[True][i] / totals[True]) - math.log(counts[False][i] / totals[False])
                   for i in range(first, first + CODES)]
    return ratios


def labelled_tokens(documents: DataFrame, text: str = "text", sample_documents: int = 3000) -> DataFrame:
    """Labelled samples for ``transition_ratios`` from a bounded number of documents.

    Random strings come from about sample_documents documents with a pattern
    match, ordinary tokens of 8 and more characters from as many others, chosen by hash.
    """
    # The hash covers every column it can, so that copies of a text spread over the sample.
    keys = [f.name for f in documents.schema if not any(k in f.dataType.simpleString() for k in ("map<", "variant"))]
    any_secret = F.coalesce(F.col(text).rlike("|".join(p for p in (ASSIGN, ACCESS, HEX))), F.lit(False))
    texts = documents.select(F.col(text).alias("text"), any_secret.alias("matched"), F.xxhash64(*keys).alias("order"))
    chosen = sample_by(texts, "matched", ["order"], sample_documents)
    found, clean = chosen.where("matched"), chosen.where("NOT matched")
    secrets = F.flatten(F.array(*(F.transform(matches(F.col("text"), p), lambda m: m["value"])
                                  for p in (ASSIGN, ACCESS, HEX))))
    return (found.select(F.explode(F.array_distinct(secrets)).alias("value"), F.lit(True).alias("random"))
            .where(F.length("value") >= 16)
            .unionByName(clean.select(F.explode(F.array_distinct(F.regexp_extract_all(
                "text", F.lit(r"([A-Za-z0-9+/_=-]{8,})"), F.lit(1)))).alias("value"), F.lit(False).alias("random"))))


def find_secrets(documents: DataFrame, ratios: list[float], text: str = "text", output: str = "secrets",
                 min_ratio: float = 10.0) -> DataFrame:
    """Add ``output``: all secret spans of each text, ordered by start.

    Each is (start, kind, end): code points, end exclusive, kind an index into
    KINDS. A token is ``random`` if its log-likelihood ratio exceeds min_ratio;
    it may cover a span found by pattern. Null and empty texts have no spans.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    # One constant: the optimizer folds it into an array before the query runs.
    table = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<float>")

    def ratio(value: Column) -> Column:
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
        return F.aggregate(_codes(value), start, lambda state, code: F.struct(
            code.alias("last"),
            (state["sum"] + F.when(state["last"] >= 0, F.get(table, state["last"] * CODES + code).cast("double"))
             .otherwise(0.0)).alias("sum")), lambda state: state["sum"])

    def spans(kind: int, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"),
                                                     m["end"].alias("end")))

    return documents.withColumn(output, F.array_sort(F.concat(
        spans(0, F.filter(matches(content, ASSIGN), lambda m: F.length(m["value"]) >= MIN_ASSIGNED)),
        spans(1, matches(content, ACCESS)),
        spans(2, matches(content, HEX)),
        spans(3, F.filter(matches(content, TOKEN), lambda m: ratio(m["value"]) > min_ratio)))))


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with each secret (as found by ``find_secrets``) replaced by the mask.

    Overlapping spans get one mask. A text without spans is returned unchanged.
    """
    ends = running(F.transform(secrets, lambda s: s["end"]), F.lit(0).cast("bigint"), lambda a, b: F.greatest(a, b))
    before = F.concat(F.array(F.lit(0).cast("bigint")), ends)
    kept = F.zip_with(secrets, F.slice(before, F.lit(1), F.size(secrets)), lambda s, done: F.when(
        s["start"] >= done, F.concat(F.substring(text, (done + 1).cast("int"), (s["start"] - done).cast("int")),
                                     F.lit(mask))).otherwise(""))
    rest = F.substring(text, (F.element_at(before, -1) + 1).cast("int"), F.length(text))
    return F.when(F.size(secrets) > 0, F.concat(F.array_join(kept, ""), rest)).otherwise(text)


def span_list(secrets: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of the given kinds as ``kind:start:end``, comma-joined."""
    chosen = F.filter(secrets, lambda s: s["kind"] < len(kinds)) if kinds != KINDS else secrets
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")
