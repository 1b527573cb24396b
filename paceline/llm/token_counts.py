"""Token counts: how many tokens a tokenizer library makes of each text.

Tokenizers cost time per character, while running text repeats its words. Each
Arrow batch is therefore cut into portions of equal bytes; the texts of a
portion are split at safe boundaries, and only pieces not met before go to the
library, as one batch call whose lengths are kept and whose ids are dropped.

A boundary is safe where one plain space stands between two other characters
that are not white space: no pre-tokenizer of the supported files joins
characters across it, so the counts of the pieces add up to the count of the
text. A text of any length is handled portion by portion, never as one call.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE_BOUNDARY = re.compile(r" (?<=\S )(?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR setting."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _library(kind: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], str]:
    """The library call that counts the tokens of each piece, and what a piece
    that follows a space needs in front to be counted as in its text."""
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda pieces: [len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)], " "
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        # This library itself puts a space before whatever it is given.
        return lambda pieces: [len(ids) for ids in processor.encode(pieces, num_threads=1)], ""
    raise ValueError(f"no tokenizer library for {kind!r} files")


def _portions(texts: list[str | None], portion_chars: int) -> Iterator[list[tuple[int, bool, str]]]:
    """Groups of (row, whether it is the start of the text, part of the text) of about portion_chars each."""
    portion: list[tuple[int, bool, str]] = []
    size = 0
    for row, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            cut = SAFE_BOUNDARY.search(text, start + max(1, portion_chars - size))
            end = cut.start() if cut else len(text)
            portion.append((row, start == 0, text[start:end]))
            size += end - start
            start = end + 1  # past the space
            if size >= portion_chars:
                yield portion
                portion, size = [], 0
    if portion:
        yield portion


class PieceCounts:
    """Counts of the pieces met so far, at most about ``remembered`` of them."""

    def __init__(self, kind: str, content: bytes, remembered: int) -> None:
        self.lengths, self.lead = _library(kind, content)
        self.remembered = remembered
        self.known: dict[str, int] = {}  # pieces that follow a space, without it

    def totals(self, texts: list[str | None], portion_chars: int) -> list[int]:
        totals = [0] * len(texts)
        for portion in _portions(texts, portion_chars):
            if len(self.known) > self.remembered:
                self.known.clear()
            known = self.known
            split = [(row, starts, SAFE_BOUNDARY.split(part)) for row, starts, part in portion]
            heads = [(row, pieces.pop(0)) for row, starts, pieces in split if starts]
            new = list({p for _, _, pieces in split for p in pieces if p not in known})
            lengths = self.lengths([h for _, h in heads] + [self.lead + p for p in new])
            known.update(zip(new, lengths[len(heads):]))
            for (row, _), length in zip(heads, lengths):
                totals[row] += length
            for row, _, pieces in split:
                totals[row] += sum(map(known.__getitem__, pieces))
        return totals


@lru_cache(maxsize=1)
def worker_counts(kind: str, content: bytes, remembered: int) -> PieceCounts:
    """One set of counts per Python worker, so that later tasks start with it."""
    return PieceCounts(kind, content, remembered)


def token_count(text: Column, tokenizer_path: str, portion_chars: int = 1_000_000,
                remembered: int = 300_000) -> Column:
    """Number of tokens of each text, as the file's library counts them.

    tokenizer_path: a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file,
    read here and sent to the executors. Begin, end and added special tokens
    are left out; special strings inside a text are treated as the library does
    by default. A null or empty text has 0 tokens.

    portion_chars bounds the text in one library call, remembered the number of
    distinct pieces whose counts a worker keeps.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    kind = os.path.splitext(tokenizer_path)[1]

    @F.arrow_udf("bigint")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = worker_counts(kind, content, remembered)
        for batch in batches:
            yield pa.array(pieces.totals(batch.to_pylist(), portion_chars), pa.int64())

    return counts(text)
