"""Near-duplicate documents by SimHash, searched with the general pigeonhole principle.

Every text gets a 64-bit fingerprint: bit i is set if it is set in over half of the hashes
of the text's word shingles. Texts whose fingerprints differ in few bits are linked,
and linked texts form components.

Search: the 64 bits are dealt into partitions, each with a threshold of its own.
If the thresholds sum to (distance - partitions + 1), two fingerprints within the
distance must agree in some partition up to its threshold. Bits that tend to be
equal together are put into one partition, so that the others stay selective, and
the thresholds come from dynamic programming over the number of candidates
expected of each. Fingerprints are then probed by partition values and compared.

Values shared by very many fingerprints (a template with small edits) would give
a quadratic number of pairs. Their members are linked through midpoints instead:
each names all fingerprints within half the distance, and whoever names the same
one is within the distance. That is exact and linear, and such groups are small.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.operators.components import connected_components
from paceline.session import work_root

BITS = 64
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
STEP = 1 << 18  # shingles of a long text handled at once
Plan = list[tuple[list[int], int]]


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 without words."""
    from xxhash import xxh64_intdigest

    words = WORD.findall((text or "").encode("utf-8", "replace").lower())  # bytes: only A-Z change
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()
    width = min(shingle, len(words))
    count = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, count, STEP):
        stop = min(count, begin + STEP)
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[begin:stop], ends[begin + width - 1:stop + width - 1])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each text over its word shingles (signed 64-bit; 0 for a text without words)."""
    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_of(t.as_py(), shingle) for t in batch], pa.int64())

    return fingerprints(text)


def bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and in how many of them each pair of bits is set together."""
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = np.asarray(batch.column(0).to_numpy(zero_copy_only=False), np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS + 1), pa.int32()), pa.array(
            [*total.tolist(), [float(rows)]], pa.list_(pa.float64()))], ["bit", "counts"])

    sums = (fingerprints.mapInArrow(together, "bit int, counts array<double>")
            .select("bit", F.posexplode("counts").alias("other", "n")).groupBy("bit", "other").agg(F.sum("n")).collect())
    matrix, rows = np.zeros((BITS, BITS)), 0
    for bit, other, n in sums:
        if bit == BITS:
            rows = int(n)
        else:
            matrix[bit, other] = n
    return rows, matrix


def partition_plan(rows: int, together: np.ndarray, distance: int) -> Plan:
    """Bits and threshold of each partition to probe (those with threshold -1 are left out)."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    agree = share ** 2 + (1 - share) ** 2  # chance that two fingerprints have the same bit
    best: tuple[float, Plan] = (np.inf, [])
    for parts in range(1, distance + 2):
        # Greedy groups of equal size: start with the bit most tied to others, add what is most tied to the group.
        left, groups = set(range(BITS)), []
        for part in range(parts):
            size = len(left) // (parts - part)
            group = [max(left, key=lambda b: (sum(correlation[b, list(left)]), -b))]
            left.remove(group[0])
            while len(group) < size:
                group.append(max(left, key=lambda b: (sum(correlation[b, group]), -b)))
                left.remove(group[-1])
            groups.append(sorted(group))
        # Cost of a threshold: variants to look up, and pairs expected to agree that far.
        costs = []
        for group in groups:
            differing = np.zeros(distance + 1)
            differing[0] = 1.0
            for bit in group:
                differing = differing * agree[bit] + np.concatenate(([0.0], differing[:-1])) * (1 - agree[bit])
            variants = np.cumsum([float(np.prod([len(group) - i for i in range(t)]) / np.prod(range(1, t + 1)))
                                  for t in range(distance + 1)])
            costs.append([0.0, *(rows * variants + rows * rows / 2 * np.cumsum(differing))])
        # Thresholds (from -1) that sum to distance - parts + 1, at the least total cost.
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            longer: dict[int, tuple[float, list[int]]] = {}
            for used, (total, chosen) in plans.items():
                for step, more in enumerate(cost):
                    if used + step <= distance + 1 and total + more < longer.get(used + step, (np.inf,))[0]:
                        longer[used + step] = total + more, [*chosen, step - 1]
            plans = longer
        if distance + 1 in plans and plans[distance + 1][0] < best[0]:
            total, thresholds = plans[distance + 1]
            best = total, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    return [_mask(chosen) for n in range(most + 1) for chosen in itertools.combinations(bits, n)]


def close_pairs(fingerprints: DataFrame, distance: int, crowded: int = 64) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    fingerprints: one distinct column ``fingerprint``. Every link is within the
    distance. Values shared by over ``crowded`` fingerprints are linked through midpoints.
    """
    rows, together = bit_statistics(fingerprints)
    plan = partition_plan(rows, together, distance)
    value = F.col("fingerprint")

    def seat(choices: list[tuple[int, int, int]]) -> DataFrame:
        """One row per (part, mask, flip): the part's bits of the fingerprint, with some flipped."""
        table = F.array(*(F.struct(F.lit(p).alias("part"), F.lit(m).alias("mask"), F.lit(f).alias("flip"))
                          for p, m, f in choices))
        return fingerprints.select("fingerprint", F.explode(table).alias("seat")).select(
            "fingerprint", "seat.part", value.bitwiseAND(F.col("seat.mask")).bitwiseXOR(F.col("seat.flip")).alias("key"))

    index = seat([(part, _mask(bits), 0) for part, (bits, _) in enumerate(plan)])
    probe = seat([(part, _mask(bits), flip) for part, (bits, most) in enumerate(plan) for flip in _flips(bits, most)])
    counted = index.groupBy("part", "key").agg(F.count(F.lit(1)).alias("members"))
    full = counted.where(F.col("members") > crowded).select("part", "key")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    found = (probe.withColumnRenamed("fingerprint", "a")
             .join(index.join(full, ["part", "key"], "left_anti").withColumnRenamed("fingerprint", "b"), ["part", "key"])
             .where((F.col("a") != F.col("b")) & near("a", "b")).select("a", "b"))

    # Members of crowded values, and whoever probes one, meet at midpoints.
    members = probe.join(full, ["part", "key"], "left_semi").select("fingerprint").distinct()
    flips = F.array(*map(F.lit, _flips(list(range(BITS)), (distance + 1) // 2)))
    midpoints = members.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", value.bitwiseXOR(F.col("flip")).alias("middle"), (F.bit_count("flip") <= distance // 2).alias("close"))
    # Whoever is close to the middle is within the distance of all that name it.
    centres = (midpoints.groupBy("middle").agg(F.min(F.when(F.col("close"), value)).alias("b"),
                                               F.count(F.lit(1)).alias("named")).where("named > 1 and b is not null"))
    through = midpoints.join(centres, "middle").select(value.alias("a"), "b").where("a <> b")
    return found.unionByName(through).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, identifier: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """(id, fingerprint, component) per row: component is the smallest id reachable over links.

    Null and empty texts have fingerprint 0 and are linked like all others.
    Rows with a null id take part; a component of such rows only is null.
    """
    work_root(documents.sparkSession)  # ensures a checkpoint folder is configured
    printed = documents.select(F.col(identifier).alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint")).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(close_pairs(distinct.select("fingerprint"), distance).checkpoint())
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    return printed.join(named.join(smallest, "component").select("fingerprint", "smallest"), "fingerprint").select(
        F.col("id").alias(identifier), "fingerprint", F.col("smallest").alias("component"))
