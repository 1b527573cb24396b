"""Language identification with error-correcting output codes.

Every language has a codeword of several bits. For each bit a binary classifier
over hashed character trigrams (naive Bayes log-odds) says whether the text
belongs to the languages with that bit set. The text gets the language whose
codeword has the smallest loss against all answers, each weighted by how well
that classifier did on the language in training; one wrong bit is outvoted. If
the two nearest codewords are about equally near, the answer is marked ambiguous.

Training counts trigrams of a bounded sample of labelled documents; prediction
is one pass over the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
STEP = 1 << 20  # bytes of a long text handled at once
LETTER = re.compile(r"[^\W\d_]")
RESULT = "struct<language:string,score:double,ambiguous:boolean>"


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the byte trigrams of a text in lower case, letters only."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    letters = np.where((data >= 0x80) | ((data >= 97) & (data <= 122)), data, 32).astype(np.uint32)
    letters = letters[np.concatenate(([True], (letters[1:] != 32) | (letters[:-1] != 32)))]  # one space at most
    for start in range(0, max(1, len(letters) - 2), STEP):
        part = letters[start:start + STEP + 2]
        yield (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA6B + part[2:] * 0xC2B2AE35) >> 17


def codewords(classes: int) -> np.ndarray:
    """Codewords of +1 and -1, one row per class, with distant rows and distinct columns."""
    if classes <= 7:
        columns = [[1] + [1 if number >> i & 1 else -1 for i in range(classes - 1)]
                   for number in range(2 ** (classes - 1) - 1)]
        return np.array(columns, np.int8).T.reshape(classes, -1)
    draws = np.random.default_rng(7).integers(0, 2, (50, classes, int(np.ceil(12 * np.log2(classes))))) * 2 - 1
    apart = [np.min((c.shape[1] - c @ c.T) + 10 ** 6 * np.eye(classes, dtype=int)) for c in draws]
    return draws[int(np.argmax(apart))].astype(np.int8)


@dataclass
class LanguageModel:
    """languages, their codewords, trigram weights per bit, and each bit's weight per language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    sharpness: float = 8.0
    margin: float = 0.02

    def answers(self, text: str) -> np.ndarray:
        """Mean log-odds per trigram for each bit."""
        total, count = np.zeros(self.codes.shape[1]), 0
        for part in trigrams(text):
            total += self.weights[part].sum(axis=0, dtype=np.float64)
            count += len(part)
        return total / max(count, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, False
        losses = (self.trust * np.logaddexp(0, -self.codes * self.sharpness * self.answers(text))).sum(axis=1)
        order = np.argsort(losses, kind="stable")
        score = 1 / np.exp(losses[order[0]] - losses).sum()
        near = len(order) > 1 and losses[order[1]] - losses[order[0]] < self.margin
        return self.languages[order[0]], float(score), bool(near)


def train(samples: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit a model to labelled rows; rows without text or language are left out.

    What reaches the driver is one table of trigram counts per language and, from
    a second pass, how often each bit was right for it.
    """
    rows = samples.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, name in zip(*(column.to_pylist() for column in batch.columns)):
                table = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                for part in trigrams(body):
                    table += np.bincount(part, minlength=BUCKETS)
        for name, table in counts.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()),
                                              pa.array(table[used], pa.int64())], ["language", "bucket", "count"])

    found = (rows.mapInArrow(count, "language string, bucket long, count long")
             .groupBy("language", "bucket").agg(F.sum("count")).collect())
    languages = sorted({r[0] for r in found})
    codes = codewords(len(languages)) if languages else np.zeros((0, 0), np.int8)
    tables = np.full((len(languages), BUCKETS), 0.5)
    for name, bucket, number in found:
        tables[languages.index(name), bucket] += number
    tables /= tables.sum(axis=1, keepdims=True)  # every language counts alike
    sides = [np.array([tables[codes[:, bit] == side].mean(axis=0) for bit in range(codes.shape[1])]) for side in (1, -1)]
    weights = np.log(sides[0] / sides[1]).T if len(languages) > 1 else np.zeros((BUCKETS, codes.shape[1]))
    model = LanguageModel(languages, codes, weights.astype(np.float32), np.ones(codes.shape))

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, seen = np.zeros(codes.shape), np.zeros(len(languages), np.int64)
        for batch in batches:
            for body, name in zip(*(column.to_pylist() for column in batch.columns)):
                at = languages.index(name)
                hits[at] += model.answers(body) * codes[at] > 0
                seen[at] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(len(languages)), pa.int64()), pa.array(seen),
                                          pa.array(hits.tolist(), pa.list_(pa.float64()))], ["at", "seen", "hits"])

    if len(languages) > 1:
        share = np.zeros(codes.shape)
        seen = np.zeros((len(languages), 1))
        for at, number, hits in (rows.mapInArrow(right, "at long, seen long, hits array<double>").groupBy("at").agg(
                F.sum("seen"), F.array(*(F.sum(F.get("hits", F.lit(b))) for b in range(codes.shape[1])))).collect()):
            share[at], seen[at] = hits, number
        share = (share + 0.5) / (seen + 1)
        model.trust = share / share.sum(axis=1, keepdims=True) * codes.shape[1]
    return model


def language(text: Column, model: LanguageModel) -> Column:
    """Struct (language, score, ambiguous) for each text.

    A null text or one without letters is ``und`` with score 0. The score (0 to 1)
    compares the nearest codeword's loss with all others'.
    """
    @F.arrow_udf(RESULT)
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores, near = zip(*(model.predict(t.as_py()) for t in batch)) if len(batch) else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(near, pa.bool_())], ["language", "score", "ambiguous"])

    return predicted(text)
