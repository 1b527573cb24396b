"""Removal of long byte strings that occur earlier in the corpus.

Every byte covered by a string of ``length`` bytes that also starts earlier is
removed: a suffix array of the corpus would show such strings as neighbours with a long
common prefix. One array over all suffixes does not fit anywhere, so suffixes are
sorted one bucket at a time:

* Each window of ``length`` bytes has an anchor, the 32 bytes in it with the smallest
  hash. Equal windows have equal anchors at equal places, so they share a bucket,
  and consecutive windows with one anchor travel together as one string.
* A first exchange of anchor hashes finds those that occur once in the corpus. No
  suffix there can repeat; usually that is most of the text, and it goes no further.
* The other strings go to the bucket of their anchor. There they are laid side by
  side, aligned at the anchor. Ranks made for each string in advance (rolling hashes from its
  start) settle ties of any depth without comparing byte by byte; equal neighbours are
  then checked on their bytes.
* An anchor inside a very common line has a different string in every document around
  it. The windows of such an anchor travel one by one, as hashes of 128 bits, to the
  bucket of their own hash: equal windows still meet, but no bucket gets the whole anchor.

Documents are handled in chunks of bounded size. Within a chunk only the earliest
of equal strings is sent on, so a passage copied everywhere reaches its bucket
once per chunk; so does each window of a common anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.ordered import number_rows

GRAM = 32
PLACE = np.uint64((1 << 24) - 1)  # low bits of a packed hash: the position
SEGMENT = 1 << 20  # windows handled at once
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xC2B2AE3D27D4EB4F
COMMON = 5000  # strings of one anchor that still go to one bucket
RUN = np.dtype([("key", "<u8"), ("id", "<i8"), ("copy", "<i4"), ("start", "<i4"), ("count", "<i4"), ("before", "<i4")])
WINDOW = np.dtype([("first", "<u8"), ("second", "<u8"), ("id", "<i8"), ("copy", "<i4"), ("start", "<i4")])
SPAN = np.dtype([("id", "<i8"), ("copy", "<i4"), ("start", "<i4"), ("count", "<i4")])  # windows that start side by side


def _power(n: int, base: int = BASE) -> np.uint64:
    return np.uint64(pow(base, n, 2 ** 64))


def _grams(data: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Hash of the ``length`` bytes (a power of two) from every position."""
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < length:
        hashes = hashes[:-size] * _power(size, base) + hashes[size:]
        size *= 2
    return hashes


@dataclass
class Chunk:
    """Documents laid end to end, and the runs of windows that share an anchor.

    A run is (key, id, copy, start, count, before): the anchor's hash, the first
    window's place, the number of windows, and the bytes from there to the anchor.
    """

    table: pa.Table
    length: int

    def __post_init__(self) -> None:
        texts = self.table["text"].combine_chunks().cast(pa.large_binary())
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.offsets = offsets - offsets[0]
        body = texts.buffers()[2]
        self.data = (np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None else np.zeros(0, np.uint8))
        self.ids = self.table["id"].to_numpy()
        self.copies = self.table["copy"].to_numpy()
        self._find_runs()

    def _find_runs(self) -> None:
        length, width = self.length, self.length - GRAM + 1
        parts = []
        for first in range(0, max(0, len(self.data) - length + 1), SEGMENT):
            data = self.data[first:first + SEGMENT + length - 1]
            grams = _grams(data, GRAM)
            mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(32)
            least, size = (mixed & ~PLACE) | np.arange(len(mixed), dtype=np.uint64), 1
            while size * 2 <= width:
                least, size = np.minimum(least[:-size], least[size:]), size * 2
            if size < width:
                least = np.minimum(least[:size - width], least[width - size:])
            anchors = (least & PLACE).astype(np.int64)
            own = self.offsets[(self.offsets > first) & (self.offsets < first + len(anchors))] - first
            starts = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1, own)))
            ends = np.append(starts[1:], len(anchors))
            parts.append((starts + first, ends + first, anchors[starts] + first, mixed[anchors[starts]]))
        starts, ends, anchors, keys = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 4
        document = np.searchsorted(self.offsets, starts, "right") - 1
        ends = np.minimum(ends, self.offsets[document + 1] - length + 1)  # windows stay inside their document
        real = ends > starts
        starts, document = starts[real], document[real]
        self.at = starts
        self.runs = np.zeros(len(starts), RUN)
        self.runs["key"], self.runs["count"], self.runs["before"] = keys[real], ends[real] - starts, anchors[real] - starts
        self.runs["id"], self.runs["copy"] = self.ids[document], self.copies[document]
        self.runs["start"] = starts - self.offsets[document]

    def _hashes(self, places: list[np.ndarray], base: int = BASE) -> list[np.ndarray]:
        """Hashes of the windows at each of the ascending lists of places."""
        half = 1 << (self.length.bit_length() - 1)
        results = [np.zeros(len(at), np.uint64) for at in places]
        for segment in range(0, len(self.data), SEGMENT):
            bounds = [np.searchsorted(at, (segment, segment + SEGMENT)) for at in places]
            if all(low == high for low, high in bounds):
                continue
            hashes = _grams(self.data[segment:segment + SEGMENT + 2 * self.length], half, base)
            for at, into, (low, high) in zip(places, results, bounds):
                here = at[low:high] - segment
                into[low:high] = hashes[here] * np.uint64(base) + hashes[here + self.length - half]
        return results

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows of the chosen runs (ascending): the earliest of equal ones, and the spans of all others."""
        counts = self.runs["count"][chosen].astype(np.int64)
        run = np.repeat(chosen, counts)
        inside = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        windows = np.zeros(len(run), WINDOW)
        for name, base in (("first", BASE), ("second", SECOND_BASE)):
            windows[name], = self._hashes([self.at[run] + inside], base)
        windows["id"], windows["copy"] = self.runs["id"][run], self.runs["copy"][run]
        windows["start"] = self.runs["start"][run] + inside
        later = later_windows(windows)
        again = np.sort(windows[later], order=["id", "copy", "start"])
        joined = ((again["id"][1:] == again["id"][:-1]) & (again["copy"][1:] == again["copy"][:-1])
                  & (again["start"][1:] == again["start"][:-1] + 1))
        begins = np.flatnonzero(np.concatenate(([True], ~joined))) if len(again) else np.zeros(0, np.int64)
        return windows[~later], spans(again[begins], np.diff(np.append(begins, len(again))))

    def repeats(self) -> np.ndarray:
        """True for each run whose whole string also occurs earlier in the chunk."""
        first, last = self._hashes([self.at, self.at + self.runs["count"] - 1])
        # The first and the last window cover the string.
        digest = (first * np.uint64(0xD6E8FEB86659FD93) + last) ^ self.runs["key"]
        order = np.lexsort((self.runs["start"], self.runs["copy"], self.runs["id"], self.runs["count"], digest))
        same = (digest[order][1:] == digest[order][:-1]) & (self.runs["count"][order][1:] == self.runs["count"][order][:-1])
        result = np.zeros(len(order), bool)
        result[order[1:]] = same
        return result


def later_windows(windows: np.ndarray) -> np.ndarray:
    """True for each window that has an equal one earlier in the corpus."""
    order = np.lexsort((windows["start"], windows["copy"], windows["id"], windows["second"], windows["first"]))
    result = np.zeros(len(windows), bool)
    result[order[1:]] = ((windows["first"][order[1:]] == windows["first"][order[:-1]])
                         & (windows["second"][order[1:]] == windows["second"][order[:-1]]))
    return result


def spans(windows: np.ndarray, counts: np.ndarray | int = 1) -> np.ndarray:
    result = np.zeros(len(windows), SPAN)
    for name in ("id", "copy", "start"):
        result[name] = windows[name]
    result["count"] = counts
    return result


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Order that brings the keys of a bucket together, and (bucket, begin, end) of each."""
    place = (keys >> np.uint64(24)) % np.uint64(buckets)
    order = np.argsort(place, kind="stable")
    numbers, begins = np.unique(place[order], return_index=True)
    return order, list(zip(numbers.tolist(), begins.tolist(), [*begins[1:].tolist(), len(keys)]))


def _aligned(runs: np.ndarray, strings: np.ndarray, length: int) -> np.ndarray:
    """One row per run with its string placed so that all anchors are in one column."""
    room = length - GRAM
    sizes = runs["count"].astype(np.int64) + length - 1
    offsets = np.cumsum(sizes) - sizes
    rows = np.zeros((len(runs), room + length), np.uint8)
    inside = np.arange(int(sizes.sum())) - np.repeat(offsets, sizes)
    rows[np.repeat(np.arange(len(runs)), sizes), inside + np.repeat(room - runs["before"], sizes)] = strings
    return rows


def earlier_windows(runs: np.ndarray, strings: np.ndarray, length: int) -> np.ndarray:
    """For every run (row) and place before the anchor (column): does that window occur earlier?

    runs hold all strings of some anchors, with their bytes end to end.
    """
    order = np.lexsort((runs["start"], runs["copy"], runs["id"], runs["key"]))
    room, rows = length - GRAM, _aligned(runs, strings, length)[order]
    sorted_runs = runs[order]
    begin = room - sorted_runs["before"].astype(np.int64)
    end = begin + sorted_runs["count"]
    ranks = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    for column in range(rows.shape[1]):
        ranks[:, column + 1] = ranks[:, column] * np.uint64(BASE) + rows[:, column] + np.uint64(1)
    found = np.zeros((len(rows), room + 1), bool)
    for column in range(room + 1):
        here = np.flatnonzero((begin <= column) & (column < end))
        tie = (ranks[here, column + length] - ranks[here, column] * _power(length)) ^ sorted_runs["key"][here]
        ranked = here[np.argsort(tie, kind="stable")]  # ties keep the order of the corpus
        tie = np.sort(tie)
        later = np.flatnonzero(tie[1:] == tie[:-1]) + 1
        window = slice(column, column + length)
        equal = (rows[ranked[later], window] == rows[ranked[later - 1], window]).all(axis=1)
        found[ranked[later[equal]], column] = True
    result = np.empty_like(found)
    result[order] = found
    return result


def remove_repeats(documents: DataFrame, identifier: str = "doc_id", text: str = "text", length: int = 100,
                   chunk_bytes: int = 8 << 20, common: int = COMMON) -> DataFrame:
    """Texts without the bytes of strings of ``length`` bytes that start earlier.

    Earlier means a smaller identifier, or the same document and an earlier start;
    strings are judged on the original texts. Returned per row: the identifier,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary). A null
    text is empty; a null identifier comes first; rows that repeat an identifier are
    separate documents in the order of their texts. Anchors with more than ``common``
    strings are spread over many tasks.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spark = documents.sparkSession
    lowest = F.lit(-(2 ** 63))
    rows = documents.select(F.col(identifier).alias("name"), F.coalesce(F.col(identifier).cast("bigint"), lowest).alias("id"),
                            F.coalesce(text, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // chunk_bytes))
    if rows.groupBy("id").count().where("count > 1").limit(1).count():
        rows = number_rows(rows, ["id"], [F.col("text").asc()], "copy").withColumn("copy", F.col("copy").cast("int"))
    else:
        rows = rows.withColumn("copy", F.lit(0))
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "copy"), F.lit(parts)).cast("int"))

    def anchors(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(Chunk(table, length).runs["key"], return_counts=True)
        order, buckets = _by_bucket(keys, parts)
        keys, counts = keys[order], counts[order].astype(np.uint32)
        return pa.table({
            "chunk": pa.array([table["chunk"][0].as_py()] * len(buckets), pa.int32()),
            "bucket": pa.array([b for b, _, _ in buckets], pa.int32()),
            "keys": pa.array([keys[i:j].tobytes() for _, i, j in buckets], pa.binary()),
            "counts": pa.array([counts[i:j].tobytes() for _, i, j in buckets], pa.binary())})

    def repeated(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]]
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        _, inverse = np.unique(np.concatenate(lists), return_inverse=True)
        totals = np.split(np.bincount(inverse, counts)[inverse], np.cumsum([len(k) for k in lists])[:-1])
        return pa.table({
            "chunk": table["chunk"],
            "keys": pa.array([k[(t > 1) & (t <= common)].tobytes() for k, t in zip(lists, totals)], pa.binary()),
            "common": pa.array([k[t > common].tobytes() for k, t in zip(lists, totals)], pa.binary())})

    def strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, length) if len(table) else None
        keys, hot = (np.frombuffer(b"".join(answers[c].to_pylist()), np.uint64) for c in ("keys", "common"))
        if chunk is None or not len(keys) + len(hot):
            return pa.table({n: pa.array([], t) for n, t in (
                ("chunk", pa.int32()), ("bucket", pa.int32()), *((n, pa.binary()) for n in ("runs", "strings", "windows", "spans")))})
        number = table["chunk"][0].as_py()
        earliest = ~chunk.repeats()
        sent = np.flatnonzero(np.isin(chunk.runs["key"], keys) & earliest)
        sent = sent[np.argsort(chunk.runs["key"][sent], kind="stable")]  # like strings side by side compress well
        order, buckets = _by_bucket(chunk.runs["key"][sent], parts)
        sent = sent[order]
        bodies = []
        for _, i, j in buckets:
            sizes = chunk.runs["count"][sent[i:j]].astype(np.int64) + length - 1
            steps = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bodies.append(chunk.data[np.repeat(chunk.at[sent[i:j]], sizes) + steps].tobytes())
        rows = [(b, chunk.runs[sent[i:j]].tobytes(), body, b"", b"") for (b, i, j), body in zip(buckets, bodies)]
        if len(hot):
            windows, settled = chunk.windows(np.flatnonzero(np.isin(chunk.runs["key"], hot) & earliest))
            order, buckets = _by_bucket(windows["first"], parts)
            windows = windows[order]
            rows += [(b, b"", b"", windows[i:j].tobytes(), b"") for b, i, j in buckets]
            rows.append((number % parts, b"", b"", b"", settled.tobytes()))  # passed on as it is
        columns = list(zip(*rows)) or [()] * 5
        return pa.table({"chunk": pa.array([number] * len(rows), pa.int32()), "bucket": pa.array(columns[0], pa.int32()), **{
            n: pa.array(c, pa.binary()) for n, c in zip(("runs", "strings", "windows", "spans"), columns[1:])}})

    def sorted_bucket(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(r.as_py(), RUN) for r in table["runs"]]
        runs = np.concatenate(lists)
        body = np.frombuffer(b"".join(table["strings"].to_pylist()), np.uint8)
        found = np.zeros((len(runs), length - GRAM + 1), bool)
        sizes = runs["count"].astype(np.int64) + length - 1
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        # A bucket holds many anchors: sort the suffixes of some of them at a time.
        by_key = np.argsort(runs["key"], kind="stable")
        keys = runs["key"][by_key]
        begin = 0
        while begin < len(runs):
            end = int(np.searchsorted(keys, keys[min(begin + 20_000, len(runs) - 1)], "right"))
            chosen = by_key[begin:end]
            steps = np.arange(int(sizes[chosen].sum())) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen])
            found[chosen] = earlier_windows(runs[chosen], body[np.repeat(offsets[chosen], sizes[chosen]) + steps], length)
            begin = end
        bits, any_found = np.packbits(found, axis=1), found.any(axis=1)
        answers, at = [], 0
        for part in lists:
            mine = slice(at, at + len(part))
            answers.append((part[any_found[mine]].tobytes(), bits[mine][any_found[mine]].tobytes()))
            at += len(part)
        lists = [np.frombuffer(w.as_py(), WINDOW) for w in table["windows"]]
        later = np.split(later_windows(np.concatenate(lists)), np.cumsum([len(w) for w in lists])[:-1])
        return pa.table({"chunk": table["chunk"], "runs": pa.array([a for a, _ in answers], pa.binary()),
                         "found": pa.array([b for _, b in answers], pa.binary()),
                         "spans": pa.array([settled.as_py() + spans(w[again]).tobytes()
                                            for settled, w, again in zip(table["spans"], lists, later)], pa.binary())})

    def removed(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({n: pa.array([], t) for n, t in zip(("name", "n_bytes", "n_removed", "n_spans", "kept"), (
                table["name"].type, pa.int64(), pa.int64(), pa.int64(), pa.binary()))})
        chunk = Chunk(table, length)
        change = np.zeros(len(chunk.data) + 1, np.int32)
        whole = chunk.repeats()
        np.add.at(change, chunk.at[whole], 1)
        np.add.at(change, chunk.at[whole] + chunk.runs["count"][whole] + length - 1, -1)
        # Places of documents in this chunk.
        order = np.lexsort((chunk.copies, chunk.ids))
        names = np.array(list(zip(chunk.ids[order], chunk.copies[order])), [("id", "<i8"), ("copy", "<i4")])

        def begins(found: np.ndarray) -> np.ndarray:
            wanted = np.zeros(len(found), names.dtype)
            wanted["id"], wanted["copy"] = found["id"], found["copy"]
            return chunk.offsets[order[np.searchsorted(names, wanted)]] + found["start"]

        runs = np.frombuffer(b"".join(answers["runs"].to_pylist()), RUN)
        if len(runs):
            found = np.unpackbits(np.frombuffer(b"".join(answers["found"].to_pylist()), np.uint8).reshape(len(runs), -1),
                                  axis=1)[:, :length - GRAM + 1]
            row, column = np.nonzero(found)
            at = (begins(runs) - (length - GRAM - runs["before"]))[row] + column
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
        found = np.frombuffer(b"".join(answers["spans"].to_pylist()), SPAN)
        if len(found):
            at = begins(found)
            np.add.at(change, at, 1)
            np.add.at(change, at + found["count"] + length - 1, -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        results = []
        for begin, end in zip(chunk.offsets[:-1], chunk.offsets[1:]):
            mask = gone[begin:end]
            results.append((int(end - begin), int(mask.sum()), int((mask[1:] & ~mask[:-1]).sum() + mask[:1].sum()),
                            chunk.data[begin:end][~mask].tobytes()))
        columns = list(zip(*results))
        return pa.table({"name": table["name"], "n_bytes": pa.array(columns[0], pa.int64()), "n_removed": pa.array(columns[1], pa.int64()),
                         "n_spans": pa.array(columns[2], pa.int64()), "kept": pa.array(columns[3], pa.binary())})

    again = dealt.groupBy("chunk").applyInArrow(anchors, "chunk int, bucket int, keys binary, counts binary").groupBy(
        "bucket").applyInArrow(repeated, "chunk int, keys binary, common binary")
    sent = dealt.groupBy("chunk").cogroup(again.groupBy("chunk")).applyInArrow(
        strings, "chunk int, bucket int, runs binary, strings binary, windows binary, spans binary")
    found = sent.groupBy("bucket").applyInArrow(sorted_bucket, "chunk int, runs binary, found binary, spans binary")
    kind = rows.schema["name"].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        removed, f"name {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed(
        "name", identifier)
