"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest distinct hashes of a text's shingles (runs of
five words, lower case). It is a uniform sample of the shingles, chosen alike for every
text, so sketches of a few hundred numbers answer for whole texts: how alike
two are, how much of one lies in the other, how many distinct shingles there
are. The sketch of a union is made from the sketches of its parts, in any order.

Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.arrays import let

SPACES = r"[\x09-\x0D\x20]+"


def sketch(text: Column, size: int = 128, shingle: int = 5) -> Column:
    """Bottom-k sketch: sorted array of at most ``size`` hashes.

    A text of fewer words than a shingle has one shingle, all its words; a null
    text or one without words has an empty sketch.
    """
    def hashes(words: Column) -> Column:
        length = F.least(F.lit(shingle), F.size(words))
        return F.when(F.size(words) > 0, F.transform(
            F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.xxhash64(F.slice(words, i, F.lit(shingle)))
        )).otherwise(F.array().cast("array<bigint>"))

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), "")
    return F.slice(F.sort_array(F.array_distinct(let(words, hashes))), 1, size)


def merged(a: Column, b: Column, size: int = 128) -> Column:
    """Sketch of both texts together, from their sketches."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = 128) -> Column:
    """Estimated share of the distinct shingles of either text that both have; 1 for two empty ones."""
    return let(merged(a, b, size), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def distinct_shingles(a: Column, size: int = 128) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    # The largest kept hash as a share of the range of hashes shows how dense they are.
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = 128) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too (1 if ``a`` has none)."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def merged_by(sketches: DataFrame, by: list[str], column: str, size: int = 128) -> DataFrame:
    """One sketch per group from the sketches of its rows.

    Every task passes on at most ``size`` hashes of a group, however large it is.
    """
    smallest = Window.partitionBy(*by).orderBy("hash")
    return (sketches.select(*by, F.explode(column).alias("hash"))
            .withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= size)
            .groupBy(*by).agg(F.sort_array(F.collect_set("hash")).alias(column)))


def with_next(documents: DataFrame, order: str, value: str, parts: int | None = None) -> DataFrame:
    """Prepare ``lead`` over all rows, by descending ``order``, without bringing them into one task.

    Rows are dealt into ranges of ``order`` (columns ``range`` and ``guest``).
    The row that follows a range's last one, the highest of the range below, is
    added to it as a guest; the highest row of all is the guest of the lowest
    range, so the last row is followed by the first. ``in_ranges()`` is the
    window to use; drop the guests afterwards. A null ``order`` counts as lowest,
    rows that repeat an ``order`` follow each other by ``value``.
    """
    parts = parts or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(order).cast("bigint"), F.lit(-(2 ** 63)))
    shares = [i / parts for i in range(1, parts)] + [1.0]

    def tops_below(tops: list[int]) -> Column:
        """Binary search: how many range tops lie below the row."""
        limits = F.array(*(F.lit(t).cast("bigint") for t in tops))
        steps = [2 ** i for i in reversed(range(len(tops).bit_length()))]
        return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda low, step: F.when(
            F.coalesce(F.get(limits, low + step - 1) < place, F.lit(False)), low + step).otherwise(low))

    near = documents.agg(F.percentile_approx(place, shares, 100 * parts)).first()[0]
    # Percentiles are doubles, which miss large numbers: the highest row of each range is its top.
    tops = sorted(r["top"] for r in documents.groupBy(tops_below(sorted({*(near or [0])})).alias("range")).agg(
        F.max(place).alias("top")).collect()) or [0]
    limits, own = F.array(*(F.lit(t).cast("bigint") for t in tops)), tops_below(tops)
    is_top = F.coalesce(F.get(limits, F.col("range")) == place, F.lit(False))
    both = F.array(F.struct(F.col("range").alias("range"), F.lit(0).alias("guest")),
                   F.struct(((F.col("range") + 1) % len(tops)).alias("range"), F.lit(1).alias("guest")))
    return (documents.withColumn("range", own)
            .withColumn("seat", F.explode(F.when(is_top, both).otherwise(F.slice(both, 1, 1))))
            .withColumn("range", F.col("seat.range")).withColumn("guest", F.col("seat.guest")).drop("seat"))


def in_ranges(order: str, value: str) -> Window:
    return Window.partitionBy("range").orderBy("guest", F.col(order).desc_nulls_last(), value)
