"""Elements of top-level JSON arrays, read by several tasks however long a file is.

An array in one file has no lines to split it by. The text reader is told to cut at
closing braces instead, so Spark deals out byte ranges of a file as usual. What a brace or
comma means depends on the text before it: whether a string is open, and how deeply
values are nested. A first pass notes for each range how it changes both, a running sum over
the ranges of a file says how each one starts, and a second pass cuts the elements. An element
that crosses ranges is put together from its parts.

A file that Spark can't split, as most compressed ones, is read by one task from its start. There a
single pass is enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ONE_TASK = r"\.(gz|deflate|lz4|snappy|zst)$"  # files of codecs that can't be split
ESCAPED = re.compile(rb"\\.", re.DOTALL)
STEPS = np.zeros(256, np.int8)
STEPS[[ord("{"), ord("[")]] = 1
STEPS[[ord("}"), ord("]")]] = -1
MARKS = STEPS != 0
MARKS[ord(",")] = True


RANGE = ["file", "start"]


def _structure(content: bytes, in_string: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Places of brackets, braces and commas outside strings, their bytes and nesting steps, and the number of quotes."""
    plain = np.frombuffer(ESCAPED.sub(b"  ", content), np.uint8)
    quotes = plain == ord('"')
    # Only whether the number of quotes is odd counts, so it may run over.
    outside = (np.cumsum(quotes, dtype=np.uint8) + np.uint8(in_string)) % 2 == 0
    places = np.flatnonzero(MARKS[plain] & outside)
    return places, plain[places], STEPS[plain[places]], int(np.count_nonzero(quotes))


def _level(content: bytes, in_string: bool, depth: int) -> tuple[list[int], list[bool], bool, int]:
    """Places that part the array's elements, whether each part lies in the array, and the state behind the content."""
    places, marks, steps, quotes = _structure(content, in_string)
    depths = depth + np.cumsum(steps, dtype=np.int64)
    level = ((marks == ord(",")) & (depths == 1)) | ((steps == 1) & (depths == 1)) | ((steps == -1) & (depths == 0))
    # Nothing lies before the array's opening bracket or behind its closing one.
    inner = [depth > 0, *(depths[level] > 0).tolist()]
    return ([-1, *places[level].tolist(), len(content)], inner,
            (in_string + quotes) % 2 == 1, int(depths[-1]) if len(depths) else depth)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int, bytes]]:
    """First row, number of rows and content of each run of rows from one byte range."""
    for batch in batches:
        places = list(zip(*[batch[name].to_pylist() for name in RANGE]))
        begin = 0
        for end in range(1, len(places) + 1):
            if end == len(places) or places[end] != places[begin]:
                content = "}".join([*batch["value"].slice(begin, end - begin).to_pylist(), ""])
                yield batch.slice(begin, 1).to_pylist()[0], end - begin, content.encode("utf-8")
                begin = end


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, bytes and quotes of each run, and how it changes the nesting if a string is open before it or not."""
    for first, rows, content in _runs(batches):
        _, _, steps, quotes = _structure(content, False)
        yield pa.RecordBatch.from_pylist([{
            **{name: first[name] for name in RANGE}, "row": first["row"], "rows": rows, "bytes": len(content),
            "quotes": quotes, "closed": int(steps.sum(dtype=np.int64)),
            "opened": int(_structure(content, True)[2].sum(dtype=np.int64))}])


def _cut(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Elements that lie in one run of rows (``whole``), or the parts of others; ``begins`` tells where a part starts an element."""
    range_, done = None, 0
    for first, rows, content in _runs(batches):
        if range_ != (first["file"], first["start"]):
            range_, done = (first["file"], first["start"]), 0
            in_string, depth = first["in_string"], first["depth"]
        done += rows
        if first["unclosed"] and done == first["range_rows"]:
            content = content[:-1]  # the file ends without the brace that rows are cut at
        edges, inner, in_string, depth = _level(content, in_string, depth)
        last = len(inner) - 1
        kept = [i for i in (range(1, last) if whole else sorted({0, last})) if inner[i]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([first["file"]] * len(kept), pa.string()), pa.array([first["start"]] * len(kept), pa.int64()),
             pa.array([first["row"]] * len(kept), pa.int64()), pa.array([i > 0 for i in kept], pa.bool_()),
             pa.array([content[edges[i] + 1:edges[i + 1]] for i in kept], pa.string())],
            ["file", "start", "row", "begins", "element"])


def _file_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, bool]]:
    """File, content and whether the file ends there, of each run of rows from one file."""
    file = held = None
    for batch in batches:
        runs, begin = pc.run_end_encode(batch["file"]), 0
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            rows = batch["value"].slice(begin, end - begin).to_pylist()
            if name == file:
                rows.insert(0, held)
            elif file is not None:
                yield file, held.encode("utf-8"), True
            # Rows are cut at braces; only behind a file's last row there is none.
            file, held, begin = name, rows.pop(), end
            if rows:
                yield file, "}".join([*rows, ""]).encode("utf-8"), False
    if file is not None:
        yield file, held.encode("utf-8"), True


def _cut_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements of files that this task reads from start to end."""
    begun, in_string, depth = [], False, 0
    for file, content, ends in _file_texts(batches):
        edges, inner, in_string, depth = _level(content, in_string, depth)
        first, *others = [content[a + 1:b] if kept else b"" for (a, b), kept in zip(pairwise(edges), inner)]
        begun.append(first)
        elements = []
        if others:
            elements = [b"".join(begun), *others[:-1]]
            begun = [others[-1]]
        if ends:
            elements.append(b"".join(begun))
            begun, in_string, depth = [], False, 0
        elements = [e for e in map(bytes.strip, elements) if e]
        yield pa.RecordBatch.from_arrays([pa.array([file] * len(elements), pa.string()), pa.array(elements, pa.string())], ["file", "element"])


def array_elements(spark: SparkSession, path: str) -> DataFrame:
    """The elements of the JSON arrays at ``path`` as text, with the ``file`` each came from.

    Each file holds one array, compact or indented. Elements need not be well formed,
    as long as their strings and brackets are closed; a file cut short gives its last
    element as far as it goes. An element may cross ranges, but has to fit into memory.
    Files may be compressed; one task then reads a whole file, unless the codec can be split. The
    length of their text isn't known, so if such an array lacks its end, a brace that the text ends with is lost.
    """
    lines = spark.read.option("lineSep", "}").text(path)
    file = F.col("_metadata.file_path")
    # Both conditions pick files before any is read.
    unsplit = lines.where(file.rlike(ONE_TASK)).select("value", file.alias("file")).mapInArrow(_cut_files, "file string, element string")
    return unsplit.unionByName(_elements_of_ranges(lines.where(~file.rlike(ONE_TASK))))


def _elements_of_ranges(lines: DataFrame) -> DataFrame:
    """The elements of arrays whose files are read in byte ranges, each by some task."""
    texts = lines.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("row"))
    changes = texts.select("value", *RANGE, "row").mapInArrow(
        _changes, "file string, start bigint, row bigint, rows bigint, bytes bigint, quotes bigint, closed bigint, opened bigint")
    # One row per batch of texts: what came before it in its file.
    before = Window.partitionBy("file").orderBy("start", "row").rowsBetween(Window.unboundedPreceding, -1)
    opens = changes.withColumn("in_string", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    nested = opens.withColumn("depth", F.coalesce(F.sum(F.when(F.col("in_string"), F.col("opened")).otherwise(F.col("closed"))).over(before), F.lit(0)))
    whole = Window.partitionBy("file")
    ranges = (nested.withColumn("file_bytes", F.sum("bytes").over(whole)).withColumn("last", F.max("start").over(whole))
              .groupBy(*RANGE).agg(F.min_by(F.struct("in_string", "depth"), "row").alias("state"), F.sum("rows").alias("range_rows"),
                                   F.max("file_bytes").alias("file_bytes"), F.max("last").alias("last")))
    # A row per byte range, about a millionth of the data, so every task can have all of them; rows keep their order.
    known = texts.join(F.broadcast(ranges), RANGE).select(
        "value", *RANGE, "row", "state.in_string", "state.depth", "range_rows",
        ((F.col("start") == F.col("last")) & ((F.col("file_bytes") > F.col("size")) | F.col("file").endswith(".bz2"))).alias("unclosed"))
    cut = lambda whole: known.mapInArrow(partial(_cut, whole=whole), "file string, start bigint, row bigint, begins boolean, element string")
    order = Window.partitionBy("file").orderBy("start", "row", "begins")
    crossing = (cut(whole=False).withColumn("number", F.sum(F.col("begins").cast("int")).over(order))
                .groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "row", "begins", "element"))).alias("parts"))
                .select("file", F.array_join("parts.element", "").alias("element")))
    return cut(whole=True).select("file", "element").unionByName(crossing).select(
        "file", F.trim(F.regexp_replace("element", r"^\s+|\s+$", "")).alias("element")).where("element <> ''")
