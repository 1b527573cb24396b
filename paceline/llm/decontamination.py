"""Benchmark decontamination by winnowing.

Test material inside training documents is found in two steps. Both sides are
first reduced to fingerprints: hashes of k consecutive words, of which only the
smallest in every window of neighbouring hashes is kept. Any passage of the
guaranteed length holds one whole window, so documents and items that share
such a passage always share a fingerprint. The hits are then extended to the
passages themselves: the windows of words of the documents hit are compared with
the items' windows, and the words they cover are counted.

Fingerprints are sets of numbers, a small part of the text; full windows are
made for the documents hit only. Built-in functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.arrays import let

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other letters as they are."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def words(text: Column) -> Column:
    """Words (a-z, digits and all characters beyond ASCII) of a text; null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def grams(items: Column, length: int | Column) -> Column:
    """Hash of every run of ``length`` consecutive words, in order."""
    return let(items, lambda w: F.when(F.size(w) >= length, F.transform(
        F.sequence(F.lit(1), F.size(w) - length + 1), lambda i: F.xxhash64(F.slice(w, i, length))))
        .otherwise(F.array().cast("array<bigint>")))


def winnowed(hashes: Column, width: int) -> Column:
    """The smallest hash of every ``width`` neighbouring ones, each once."""
    if width == 1:
        return F.array_distinct(hashes)
    return F.array_distinct(let(hashes, lambda h: F.when(F.size(h) >= width, F.transform(
        F.sequence(F.lit(1), F.size(h) - width + 1), lambda i: F.least(
            *(F.get(h, i + (k - 1)) for k in range(width)))))
        .otherwise(F.array().cast("array<bigint>"))))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5,
                      document_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Benchmark passages in each document.

    A window is ``window`` consecutive words of an item (the whole item if it is
    shorter); a document word inside any occurrence of one is hit. Returns one
    row per row of documents: its id, ``n_words``, ``n_hit`` and ``item_ids``
    (items with occurring windows, sorted as strings). Passages of an item with a
    null id are hit too, but it isn't named. Items and documents without words have no hits. Rows that repeat
    an id are told apart by their text.
    """
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"), words(F.col(item_text)).alias("words"))
             .where(F.size("words") > 0).withColumn("length", F.least(F.lit(window), F.size("words"))))
    # One to ``window`` lengths: short items are windows of their own length.
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    rows = documents.select(F.col(document_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    keyed = rows.withColumn("version", F.xxhash64("text"))
    split = keyed.select("id", "version", words(F.col("text")).alias("words"))

    # Items of fewer words than a fingerprint spans are their own fingerprints, so that they
    # bring up the documents that hold them and no others. Of the rest the shortest passage
    # to find sets the guarantee: gram + width - 1 words.
    short = [length for length in lengths if length < gram]
    width = min([length for length in lengths if length >= gram], default=gram) - gram + 1

    def fingerprints(chosen: list[int]) -> Column:
        parts = [grams(F.col("words"), length) for length in chosen]
        return F.array_distinct(F.flatten(F.array(*parts))) if parts else F.array().cast("array<bigint>")

    long_ones = winnowed(grams(F.col("words"), gram), width)
    own = F.when(F.col("length") >= gram, long_ones).otherwise(grams(F.col("words"), F.col("length")))
    wanted = items.select(F.explode(own).alias("fingerprint")).distinct()
    of_documents = F.explode(F.concat(long_ones, fingerprints(short)) if short else long_ones).alias("fingerprint")
    hit = (split.select("id", "version", of_documents).join(wanted, "fingerprint", "left_semi")
           .select("id", "version").distinct())

    # Extend: windows of the documents hit, by position, against the items' windows.
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["version"] == b["version"])
    suspects = keyed.join(hit, same(keyed, hit), "left_semi").select(
        "id", "version", words(F.col("text")).alias("words"))
    spans = None
    for length in lengths:
        found = suspects.select("id", "version", F.lit(length).alias("length"),
                                F.posexplode(grams(F.col("words"), length)).alias("start", "gram"))
        spans = found if spans is None else spans.unionByName(found)
    counted = keyed.select("id", "version", F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    if spans is None:
        return counted.select(F.col("id").alias(document_id), "n_words", F.lit(0).cast("bigint").alias("n_hit"),
                              F.array().cast("array<string>").alias("item_ids"))
    item_windows = items.select("item", "length", F.explode(grams(F.col("words"), F.col("length"))).alias("gram"))
    spans = spans.join(item_windows.select("length", "gram").distinct(), ["length", "gram"], "left_semi")

    # Words covered by the union of the spans: each adds what lies beyond all before it.
    in_order = Window.partitionBy("id", "version").orderBy("start", "length").rowsBetween(
        Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (spans.withColumn("done", F.coalesce(F.max(end).over(in_order), F.lit(0)))
               .groupBy("id", "version").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "done"))).alias("n_hit")))
    named = (spans.select("id", "version", "length", "gram").distinct()
             .join(item_windows.distinct(), ["length", "gram"])
             .groupBy("id", "version").agg(F.array_sort(F.collect_set("item")).alias("item_ids")))
    result = covered.join(named, same(covered, named)).select(
        covered["id"], covered["version"], "n_hit", "item_ids")
    return counted.join(result, same(counted, result), "left").select(
        counted["id"].alias(document_id), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
