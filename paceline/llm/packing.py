"""Training sequences of neighbouring documents, packed along a space-filling curve.

Documents that share words should share sequences. The token counts of a document
are a long hashed vector; random signs project it to a few dimensions, and the place
on a Hilbert curve through these turns nearness into order. Spark sorts the documents
by that place over as many tasks as their size needs, and each task fills sequences
with what comes next, cutting documents where a sequence is full.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm import bpe, bulk_encoding
from paceline.session import run_dir

DIMENSIONS = 4
CURVE_BITS = 15  # per dimension, so that a place on the curve fits a long
HASHED_WORDS = 4096
PORTION_CHARS = 4_000_000


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each cell (a row of whole coordinates below 2**bits)."""
    axes = [column.astype(np.int64) for column in cells.T]
    # Undo, from the coarsest bit on, how the curve turns and mirrors its quadrants.
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in range(len(axes)):
            upper = axes[axis] >> level & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, swapped)
            if axis:
                axes[axis] = axes[axis] ^ swapped
    # The bits of one level, axis by axis, count the quadrants in the curve's order (a Gray code).
    place = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            place = place << 1 | parity
    return place


def _signs() -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1.0, 1.0], np.float32), (HASHED_WORDS, DIMENSIONS))


def document_places(tokens: np.ndarray, ends: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Curve places of documents, given all their tokens in one array and the end of each."""
    hashed = tokens.astype(np.int64) * 2654435761 >> 8 & HASHED_WORDS - 1
    starts = np.append(0, ends[:-1])
    sums = np.stack([np.add.reduceat(signs[:, d][hashed], starts, dtype=np.float64) for d in range(DIMENSIONS)], axis=1)
    means = sums / (ends - starts)[:, None]  # from -1 to 1
    return curve_places(((means + 1) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.int64), CURVE_BITS)


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about PORTION_CHARS together."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= PORTION_CHARS or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def sequence_ends(tokens: int, length: int) -> list[int]:
    """Where sequences end in a last run of fewer tokens than ``length``: each takes the largest power of two left."""
    ends, end = [], 0
    while end < tokens:
        end += min(length, 1 << (tokens - end).bit_length() - 1)
        ends.append(end)
    return ends


def _token_counts(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["ids"]).to_numpy().astype(np.int64) // 4


def _cut(rows: pa.RecordBatch, ends: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Cut the token runs of ``rows`` (document, tokens, start, ids) at the ends of sequences.

    Returns the pieces in the same form, the number of each piece's sequence and its offset there.
    """
    widths = _token_counts(rows)
    row_ends = np.cumsum(widths)
    borders = np.union1d(np.append(0, row_ends), ends)
    starts = borders[:-1]
    row = np.searchsorted(row_ends, starts, "right")
    sequence = np.searchsorted(ends, starts, "right")
    content = b"".join([i.as_buffer() for i in rows["ids"]])
    ids = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(borders * 4), pa.py_buffer(content)])
    begins = rows["start"].to_numpy()[row] + starts - (row_ends - widths)[row]
    pieces = pa.RecordBatch.from_arrays(
        [rows["document"].take(pa.array(row)), rows["tokens"].take(pa.array(row)), pa.array(begins), ids.cast(pa.binary())],
        ["document", "tokens", "start", "ids"])
    return pieces, sequence, starts - np.append(0, ends)[sequence]


def pack(documents: DataFrame, tokenizer_path: str, identifier: str = "doc_id", text: str = "text",
         length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    A document is its token ids and ``end_id``; a null or empty text is that one id. Each
    row of ``documents`` is a document of its own, also where ids are null or repeated.
    Returned are, per piece: the identifier, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian, 32 bits each), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens before it in the sequence). The last tokens of a
    task fill sequences whose lengths are powers of two, so nothing is padded.

    The encoded documents are written to the shared folder once, as sorting reads them
    twice. Equal documents have equal places and are spread by a row number.
    """
    description = bpe._read(tokenizer_path)
    vocabulary = max(json.loads(description)["model"]["vocab"].values()) + len(json.loads(description)["added_tokens"])
    stored = "<u2" if vocabulary < 1 << 16 else "<u4"
    signs = _signs()

    @F.arrow_udf("place bigint, tokens bigint, ids binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = bulk_encoding.worker_encoder(description)
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            places, counts, contents = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for texts in _portions([t or "" for t in batch.to_pylist()]):
                ids = [i + end for i in encoder.encode_all(texts)]
                counts.append(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
                tokens = np.frombuffer(b"".join(ids), "<u4")
                ends = np.cumsum(counts[-1])
                places.append(document_places(tokens, ends, signs))
                narrow, width = tokens.astype(stored).tobytes(), np.dtype(stored).itemsize
                edges = [0, *(ends * width).tolist()]
                contents += [narrow[a:b] for a, b in zip(edges, edges[1:])]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(places)), pa.array(np.concatenate(counts)),
                                              pa.array(contents, pa.binary())], ["place", "tokens", "ids"])

    spark = documents.sparkSession
    path = f"{run_dir(spark, 'packing')}/encoded"
    (documents.select(F.col(identifier).alias("document"), encoded(F.col(text)).alias("encoded"))
     .select("document", "encoded.*", F.monotonically_increasing_id().alias("row")).write.parquet(path))
    ordered = spark.read.parquet(path).repartitionByRange("place", "row").sortWithinPartitions("place", "row")

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32
        left = None  # pieces of the sequence that is not yet full

        def rows_of(pieces: pa.RecordBatch, sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pieces["document"], pieces["start"], pa.array(_token_counts(pieces)), pieces["ids"], pieces["tokens"],
                 pa.array(sequence_id + sequence), pa.array(offset)], names)

        for batch in batches:
            ids = pa.array([np.frombuffer(i.as_buffer(), stored).astype("<u4").tobytes() for i in batch["ids"]], pa.binary())
            rows = pa.RecordBatch.from_arrays([batch["document"], batch["tokens"], pa.array(np.zeros(len(batch), np.int64)), ids],
                                              ["document", "tokens", "start", "ids"])
            if left is not None:
                rows = pa.concat_batches([left, rows])
            total = int(_token_counts(rows).sum())
            full = np.arange(length, total + 1, length)
            pieces, sequence, offset = _cut(rows, full)
            done = int(np.searchsorted(sequence, full.size))
            yield rows_of(pieces.slice(0, done), sequence[:done], offset[:done])
            left = pieces.slice(done)
            sequence_id += full.size
        if left is not None and len(left):
            total = int(_token_counts(left).sum())
            yield rows_of(*_cut(left, np.array(sequence_ends(total, length))))

    names = [identifier, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = ordered.schema["document"].dataType.simpleString()
    return ordered.select("document", "tokens", "ids").mapInArrow(
        filled, f"`{identifier}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
