"""Fill-in-the-middle examples: texts reordered so that a model learns to write what is missing.

A text is cut twice, and the middle moves behind the rest. Cuts are given in
characters, while texts are stored in UTF-8, where these differ in size. The offsets at
which characters begin are a set of numbers, kept as containers of up to 65,536
neighbouring ones: a list, a bitmap or runs, whichever is smallest. The number of
offsets before each container is known, so the n-th offset is found by a search for its
container and a look inside that one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINER_BITS = 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Runs:
    """Container of a few runs of neighbouring numbers."""

    def __init__(self, values: np.ndarray, firsts: np.ndarray) -> None:
        self.starts = values[firsts]
        self.before = firsts  # numbers before each run

    def select(self, rank: int) -> int:
        run = np.searchsorted(self.before, rank, "right") - 1
        return int(self.starts[run]) + rank - int(self.before[run])


class Bitmap:
    """Container of many scattered numbers: one bit for each possible one."""

    def __init__(self, values: np.ndarray) -> None:
        bits = np.zeros(1 << CONTAINER_BITS, bool)
        bits[values] = True
        self.bytes = np.packbits(bits)
        self.through = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int32)

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.through, rank, "right"))
        earlier = int(self.through[at - 1]) if at else 0
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bytes[at:at + 1]))[rank - earlier])


class Values:
    """Container of few numbers: the sorted list of them."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.values[rank])


def container(values: np.ndarray) -> Runs | Bitmap | Values:
    """The smallest container for sorted numbers below 65,536."""
    firsts = np.flatnonzero(np.diff(values, prepend=-2) != 1)
    sizes = {Runs: 4 * firsts.size, Values: 2 * values.size, Bitmap: 1 << CONTAINER_BITS - 3}
    kind = min(sizes, key=sizes.get)
    return Runs(values, firsts) if kind is Runs else kind(values)


class BoundarySet:
    """Sorted offsets that can be asked for the n-th one."""

    def __init__(self, offsets: np.ndarray) -> None:
        self.high, firsts = np.unique(offsets >> CONTAINER_BITS, return_index=True)
        self.before = np.append(firsts, offsets.size)
        low = offsets & (1 << CONTAINER_BITS) - 1
        self.containers = [container(low[a:b]) for a, b in zip(self.before, self.before[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.high[at]) << CONTAINER_BITS | self.containers[at].select(rank - int(self.before[at]))


def character_boundaries(utf8: np.ndarray) -> BoundarySet:
    """Byte offsets at which characters begin, and the end of the text."""
    return BoundarySet(np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), utf8.size))


def cut_offsets(text: Column, first: Column, second: Column) -> Column:
    """Struct of the byte offsets ``first`` and ``second`` after that many characters of each text.

    Null texts are empty. The cuts must lie between 0 and the text's length.
    """
    @F.arrow_udf("first int, second int")
    def offsets(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *cuts in batches:
            found = np.zeros((2, len(texts)), np.int32)
            for row, (value, one, other) in enumerate(zip(texts, *[c.to_pylist() for c in cuts])):
                boundaries = character_boundaries(np.frombuffer(value.as_buffer() or b"", np.uint8))
                found[:, row] = boundaries.select(one), boundaries.select(other)
            yield pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1])], ["first", "second"])

    return offsets(text, first, second)


def _draws(identifier: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 for each identifier (null: as an empty one), the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(identifier.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(documents: DataFrame, identifier: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each text with its middle moved to the end, as an example for filling in.

    Returned are, per row: the identifier, ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Form ``psm`` gives prefix, suffix, middle, each behind
    its mark; ``spm`` puts the suffix first, for ``suffix_first_percent`` of the others.
    ``plain`` leaves the text as it is, without cuts: for ``plain_percent`` of the texts, empty
    ones (null counts as empty), and those that hold a mark. Cuts and forms follow from seed and
    identifier, so rows with equal identifiers are cut at the same draws.
    """
    h1, h2, h3, h4 = _draws(F.col("identifier"), seed)
    n = F.col("n")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.col("text").contains(mark)
    rows = (documents.select(F.col(identifier).alias("identifier"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .withColumn("n", F.char_length("text").cast("bigint"))
            .withColumn("form", F.when((n == 0) | marked | (h3 % 100 >= 100 - plain_percent), "plain")
                        .when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm"))
            .withColumn("first", F.least(h1 % (n + 1), h2 % (n + 1)))
            .withColumn("second", F.greatest(h1 % (n + 1), h2 % (n + 1)))
            .withColumn("cut", cut_offsets(F.col("text"), F.col("first"), F.col("second"))))
    content = F.col("text").cast("binary")
    between = lambda start, end: F.substring(content, start + 1, end - start).cast("string")
    prefix = F.concat(F.lit(PREFIX), between(F.lit(0), F.col("cut.first")))
    middle = F.concat(F.lit(MIDDLE), between(F.col("cut.first"), F.col("cut.second")))
    suffix = F.concat(F.lit(SUFFIX), between(F.col("cut.second"), F.octet_length("text")))
    cut = F.col("form") != "plain"
    return rows.select(
        F.col("identifier").alias(identifier), "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
        F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` started from."""
    def part(mark: str) -> Column:  # from its mark to the next one, as each stands once
        rest = F.substring_index(output, mark, -1)
        for other in (PREFIX, SUFFIX, MIDDLE):
            if other != mark:
                rest = F.substring_index(rest, other, 1)
        return rest

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
