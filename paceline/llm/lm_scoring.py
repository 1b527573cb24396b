"""Language-model scores: the log-probability of each text under a subword lattice.

A word can be cut into vocabulary pieces in many ways. Its probability is the sum
over all of them, each the product of its pieces' probabilities; the forward
recursion adds them up in log space without listing them. Pieces come from an
existing vocabulary, whose scores start one round of re-estimation over the
training words, weighted by their counts in the corpus.

The corpus vocabulary grows with the corpus and never reaches one machine:

* words are counted per task and added up in buckets of the vocabulary;
* documents are dealt into chunks of bounded size; each chunk asks the buckets
  for its distinct words and gets counts and lattice scores back;
* the documents of a chunk are then scored from that small dictionary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.session import work_root

WORD_START = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)  # of the polynomial hash of substrings
CHARACTERS = 0x110000
LIKELY_BITS = 20
GROUP = 400_000  # characters of words handled side by side
HELD_WORDS = 300_000  # distinct words that a counting task holds before passing them on
PACKED = "bucket int, words array<binary>, counts array<bigint>"


def words_of(text: str | None) -> list[bytes]:
    """Words between white space, A-Z in lower case (both touch ASCII only, in bytes)."""
    return (text or "").encode("utf-8", "replace").lower().split()


def read_pieces(model_path: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a sentencepiece vocabulary and starting log-probabilities from its scores.

    Scores of merge vocabularies are negative ranks; frequency falls with the rank.
    """
    from sentencepiece import SentencePieceProcessor

    with open(model_path, "rb") as file:
        library = SentencePieceProcessor(model_proto=file.read())
    kept = [i for i in range(library.get_piece_size()) if not (
        library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    pieces = {library.id_to_piece(i): library.get_score(i) for i in kept}
    scores = np.array(list(pieces.values()))
    start = scores if scores.min() > -100 else -np.log(10.0 - scores)
    return list(pieces), start - np.logaddexp.reduce(start)


@dataclass
class PieceModel:
    """Sorted hashes of the pieces with their log-probabilities; the last entry is an unknown character."""

    hashes: np.ndarray
    scores: np.ndarray
    longest: int  # characters of the longest piece
    end: float = 0.0

    @classmethod
    def start(cls, pieces: list[str], scores: np.ndarray) -> PieceModel:
        hashes = np.array([_hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], np.append(scores[order], -10.0), max(map(len, pieces)))

    def refitted(self, counts: np.ndarray, ends: float) -> PieceModel:
        counts = np.append(counts, ends) + 0.1
        scores = np.log(counts / counts.sum())
        return PieceModel(self.hashes, scores[:-1], self.longest, float(scores[-1]))

    def lattice(self, words: list[bytes], weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each word, and expected uses of each piece if weights are given."""
        texts = [WORD_START + w.decode("utf-8", "replace") for w in words]
        lengths = np.array([len(t) for t in texts], np.int64)
        result, uses = np.zeros(len(words)), np.zeros(len(self.scores))
        order, at = np.argsort(lengths, kind="stable"), 0
        while at < len(order):
            # Words of like length side by side, so that little room is padding.
            width = int(lengths[order[at]])
            most = max(1, GROUP // (width + 4))
            group = order[at:at + most]
            group = group[lengths[group] <= width + 3]
            with np.errstate(divide="ignore"):  # places beyond the end of a word have probability zero
                result[group] = self._group([texts[i] for i in group], lengths[group],
                                            None if weights is None else weights[group], uses)
            at += len(group)
        return result, uses

    @cached_property
    def likely(self) -> np.ndarray:
        """For the first bits of a hash, whether any piece has them: most substrings are no pieces."""
        likely = np.zeros(1 << LIKELY_BITS, bool)
        likely[self.hashes >> np.uint64(64 - LIKELY_BITS)] = True
        return likely

    def _pieces(self, codes: np.ndarray, first: int, last: int) -> np.ndarray:
        """Piece ids by end (after ``first`` up to ``last``), length (from 1) and word; -1 where there is none."""
        found = np.full((last - first, self.longest, codes.shape[1]), -1, np.int32)
        hashed = np.zeros((last - first, codes.shape[1]), np.uint64)
        for back in range(min(self.longest, last)):
            skipped = max(0, back - first)  # ends too near the start of the word
            hashed[skipped:] += codes[first + skipped - back:last - back] * np.uint64(pow(int(BASE), back, 2 ** 64))
            end, word = np.nonzero(self.likely[hashed[skipped:] >> np.uint64(64 - LIKELY_BITS)])
            values = hashed[end + skipped, word]
            piece = np.minimum(np.searchsorted(self.hashes, values), len(self.hashes) - 1)
            there = self.hashes[piece] == values
            found[end[there] + skipped, back, word[there]] = piece[there]
        single = found[:, 0]
        single[single < 0] = len(self.hashes)  # an unknown character
        return found

    def _group(self, texts: list[str], lengths: np.ndarray, weights: np.ndarray | None, uses: np.ndarray) -> np.ndarray:
        width, words, longest = int(lengths.max()), np.arange(len(texts)), self.longest
        codes = np.frombuffer("".join(t.ljust(width, "\0") for t in texts).encode("utf-32-le"), np.uint32)
        codes = np.ascontiguousarray(codes.reshape(len(texts), width).T).astype(np.uint64) + np.uint64(1)
        scores = np.concatenate((self.scores[:-1], [self.scores[-1] - np.log(CHARACTERS), -np.inf]))
        block = max(longest, GROUP // len(texts))  # of a very long word, some places at a time

        before = np.zeros((width + 1, len(texts)))  # log-probability of each word up to each place
        for first in range(0, width, block):
            by_end = self._pieces(codes, first, min(width, first + block))
            for end, pieces in enumerate(by_end, first + 1):
                start = max(0, end - longest)
                before[end] = _log_sum(before[start:end][::-1] + scores[pieces[:end - start]])
        total = before[lengths, words]
        if weights is None:
            return total

        after = np.full((width + 1, len(texts)), -np.inf)  # the same from each place to the end
        after[lengths, words] = 0.0
        steps = np.arange(longest)
        for first in reversed(range(0, width, block)):
            last = min(width, first + block)
            if width > block:  # else it holds the whole words
                by_end = self._pieces(codes, first, min(width, last + longest))
            used, shares = [], []
            for start in reversed(range(first, last)):
                reach = steps[:width - start]
                pieces = by_end[start - first + reach, reach]
                rest = scores[pieces] + after[start + 1:start + 1 + longest]
                after[start] = np.maximum(after[start], _log_sum(rest))
                length, word = np.nonzero(rest > -np.inf)
                used.append(pieces[length, word])
                shares.append(weights[word] * np.exp(before[start, word] + rest[length, word] - total[word]))
            uses += np.bincount(np.concatenate(used), np.concatenate(shares), len(uses))
        return total


def _log_sum(values: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of each column's numbers, given their logarithms."""
    most = np.maximum(values.max(axis=0), -1e300)
    return most + np.log(np.exp(values - most).sum(axis=0))


def _hash(piece: str) -> int:
    value = 0
    for c in piece:
        value = (value * int(BASE) + ord(c) + 1) % 2 ** 64
    return value


def _packed(words: list[bytes], buckets: int, *columns: Iterable) -> Iterator[tuple[int, pa.Array, list[pa.Array]]]:
    """Words and their columns by bucket of the vocabulary."""
    place = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
    order = np.argsort(place, kind="stable")
    values = [pa.array(words, pa.binary()).take(pa.array(order)), *(pa.array(c).take(pa.array(order)) for c in columns)]
    numbers, starts = np.unique(place[order], return_index=True)
    for number, start, end in zip(numbers.tolist(), starts, [*starts[1:], len(words)]):
        first, *rest = (v.slice(start, end - start) for v in values)
        yield number, first, rest


def _lists(arrays: list[pa.Array], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(arrays) if arrays else pa.array([], kind))


def _counts(table: pa.Table) -> dict[bytes, int]:
    total: dict[bytes, int] = {}
    for words, counts in zip(table["words"], table["counts"]):
        for word, count in zip(words.values.to_pylist(), counts.values.to_pylist()):
            total[word] = total.get(word, 0) + count
    return total


def vocabulary(texts: DataFrame, buckets: int) -> DataFrame:
    """Counts of all words of the column ``text``: one row per bucket (words, counts)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emitted(counter: Counter[bytes]) -> pa.RecordBatch:
            rows = list(_packed(list(counter), buckets, counter.values()))
            return pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), _lists([r[1] for r in rows], pa.binary()),
                _lists([r[2][0] for r in rows], pa.int64())], ["bucket", "words", "counts"])

        counter: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counter.update(words_of(text.as_py()))
                if len(counter) > HELD_WORDS:
                    yield emitted(counter)
                    counter = Counter()
        if counter:
            yield emitted(counter)

    def added(table: pa.Table) -> pa.Table:
        total = _counts(table)
        return pa.table({"bucket": table["bucket"][:1], "words": _lists([pa.array(list(total), pa.binary())], pa.binary()),
                         "counts": _lists([pa.array(list(total.values()), pa.int64())], pa.int64())})

    return texts.select("text").mapInArrow(count, PACKED).groupBy("bucket").applyInArrow(added, PACKED)


def fitted(counts: DataFrame, model: PieceModel, ends: int) -> PieceModel:
    """The piece model re-estimated once from a vocabulary table; ends is the number of texts."""
    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(model.scores))
        for batch in batches:
            for words, numbers in zip(batch.column(0), batch.column(1)):
                uses += model.lattice(words.values.to_pylist(), words_to_float(numbers))[1]
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(uses[used])], ["piece", "uses"])

    total = np.zeros(len(model.scores))
    for piece, uses in (counts.select("words", "counts").mapInArrow(expected, "piece long, uses double")
                        .groupBy("piece").agg(F.sum("uses")).collect()):  # one row per piece at most
        total[piece] = uses
    return model.refitted(total, ends)


def words_to_float(numbers: pa.ListScalar) -> np.ndarray:
    return numbers.values.to_numpy(zero_copy_only=False).astype(np.float64)


def score_documents(documents: DataFrame, training: DataFrame, model_path: str, identifier: str = "doc_id",
                    text: str = "text", chunk_bytes: int = 8 << 20) -> DataFrame:
    """Score every row of documents with statistics of the training rows.

    A text's tokens are its words and one end. Returned per row: the identifier,
    ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-0.1 word counts) and ``score``
    (log10 probability under the subword lattice). A null text counts as empty;
    with no training rows every token is unknown.
    """
    spark = documents.sparkSession
    work_root(spark)  # ensures a checkpoint folder is configured
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // chunk_bytes))

    counts = vocabulary(training.select(F.col(text).alias("text")), parts).checkpoint()
    texts = training.count()
    row = counts.agg(F.sum(F.size("words")), F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    distinct, tokens = (row[0] or 0) + (texts > 0), (row[1] or 0) + texts
    pieces = fitted(counts, PieceModel.start(*read_pieces(model_path)), texts)

    def ask(table: pa.Table) -> pa.Table:
        words: set[bytes] = set()
        for value in table["text"]:
            words.update(words_of(value.as_py()))
        rows = list(_packed(list(words), parts))
        return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(rows), pa.int32()),
                         "bucket": pa.array([r[0] for r in rows], pa.int32()), "words": _lists([r[1] for r in rows], pa.binary())})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        total = _counts(known)
        wanted = [row.values.to_pylist() for row in asked["words"]]
        distinct_words = list({w for row in wanted for w in row})
        scores = dict(zip(distinct_words, pieces.lattice(distinct_words)[0].tolist()))
        return pa.table({"chunk": asked["chunk"], "words": asked["words"],
                         "counts": pa.array([[total.get(w, 0) for w in row] for row in wanted], pa.list_(pa.int64())),
                         "scores": pa.array([[scores[w] for w in row] for row in wanted], pa.list_(pa.float64()))})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        place: dict[bytes, int] = {}
        number, lattice = [texts], [pieces.end]  # entry 0 is the end of a text
        for words, found, scores in zip(answers["words"], answers["counts"], answers["scores"]):
            place.update(zip(words.values.to_pylist(), range(len(number), len(number) + len(words))))
            number += found.values.to_pylist()
            lattice += scores.values.to_pylist()
        seen = np.array(number, np.float64)
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (distinct + 1)))
        subword = np.array(lattice) / np.log(10)
        results = []
        for value in rows["text"]:
            at = np.array([0, *map(place.__getitem__, words_of(value.as_py()))])
            results.append((len(at), int((seen[at] > 0).sum()), base[at].sum(), subword[at].sum()))
        columns = list(zip(*results)) or [[]] * 4
        return pa.table({"id": rows["id"], "n_tokens": pa.array(columns[0], pa.int64()), "n_known": pa.array(columns[1], pa.int64()),
                         "base_score": pa.array(columns[2], pa.float64()), "score": pa.array(columns[3], pa.float64())})

    dealt = documents.select(F.col(identifier).alias("id"), F.col(text).alias("text"),
                             F.pmod(F.xxhash64(identifier, text), F.lit(parts)).cast("int").alias("chunk"))
    asked = dealt.groupBy("chunk").applyInArrow(ask, "chunk int, bucket int, words array<binary>")
    answered = asked.groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(
        answer, "chunk int, words array<binary>, counts array<bigint>, scores array<double>")
    kind = dealt.schema["id"].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double").select(
        F.col("id").alias(identifier), "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")
