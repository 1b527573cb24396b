"""Exact byte-pair encoding and decoding by dynamic programming over prefixes.

The usual encoder repeats "merge the best pair" until nothing merges. The same
ids follow from one pass over the text of a word: for every prefix exactly one
token can stand last in its encoding. An automaton over the vocabulary (a trie
with suffix links) lists the tokens that end at each position; the one that may
follow the last token of the prefix before it is stored. A pair of tokens may
stand side by side when undoing their merges in reverse order never exposes a
pair that would have merged first. Back-pointers from the end of the word give
the ids.

Words repeat, so each worker keeps the encodings of chunks (text between plain
spaces or line ends) that it has met. What it keeps is bounded in bytes, and a long
chunk, such as a text without spaces, is never kept.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_END = "</w>"
# One character that stands for the end of a word inside the automaton.
END_MARK = "\ue000"
# Chunks of more characters are encoded anew each time.
LONGEST_KEPT = 64
# What a kept chunk takes beside its characters and ids: two objects and a table entry.
ENTRY_BYTES = 180
# Up to this letter all Unicode editions agree on case, classes and composition.
LAST_SETTLED = "\u024f"


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encoder of a vocabulary with word ends, built from its JSON description."""

    def __init__(self, description: str, memory: int = 128 << 20) -> None:
        import ahocorasick
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(description)
        spec = json.loads(description)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"] is not None:
            raise ValueError("not a byte-pair vocabulary with word ends")
        vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.characters = byte_characters()

        # rank of the merge that makes a pair, and the pair that made a token
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = rank
            if whole not in self.halves:
                self.halves[whole], self.rank[whole] = pair, rank
        self.compatible: dict[int, bool] = {}  # by left id * 2**32 + right id
        self.id_bytes = {i: i.to_bytes(4, "little") for i in (*vocabulary.values(), *self.special.values())}

        self.automaton = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            marked = token[: -len(WORD_END)] + END_MARK if token.endswith(WORD_END) and token != WORD_END else token
            if number in self.rank or len(marked.removesuffix(END_MARK)) == 1:
                self.automaton.add_word(marked, (number, len(marked)))
        self.automaton.make_automaton()
        self.memory = memory  # bytes for kept chunks and tested pairs
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.older: dict[str, bytes] = {}  # what was known before it got too much

    def may_follow(self, left: int, right: int) -> bool:
        """True if the encoder leaves these two tokens side by side."""
        if len(self.compatible) * ENTRY_BYTES > self.memory // 2:
            self.compatible.clear()
        answer = self.compatible[left << 32 | right] = self._stays_apart(left, right)
        return answer

    def _stays_apart(self, left: int, right: int) -> bool:
        # Undo merges from the latest to the earliest. The pair across the border
        # existed until the next merge undone took place, so it must not rank
        # before that merge. Of equal ranks, the pair further left merges first.
        limit, left_limits = len(self.merged), False
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and (rank < limit or (rank == limit and not left_limits)):
                return False
            left_rank, right_rank = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                limit, left_limits, left = left_rank, True, self.halves[left][1]
            else:
                limit, left_limits, right = right_rank, False, self.halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's byte characters."""
        last = [-1] * (len(word) + 2)  # the last token of each prefix, and its length
        lengths = last.copy()
        tested = self.compatible.get
        for end, (token, length) in self.automaton.iter(word + END_MARK):
            end += 1
            if last[end] < 0:
                start = end - length
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    stays = tested(before << 32 | token)
                    if not (self.may_follow(before, token) if stays is None else stays):
                        continue
                last[end], lengths[end] = token, length
        ids, at = [], len(word) + 1
        while at:
            ids.append(last[at])
            at -= lengths[at]
        ids.reverse()
        return ids

    def _words(self, text: str) -> list[str]:
        """Normalised words of a text without special strings, in byte characters."""
        if text.isascii() and text.isprintable():
            return self.words.findall(text.lower())
        if text and max(text) > LAST_SETTLED:
            # Unicode editions differ in such characters: ask the tokenizer's own tables.
            return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(
                self.library.normalizer.normalize_str(text))]
        text = "".join(c.lower() for c in unicodedata.normalize("NFC", text))
        return ["".join(map(self.characters.__getitem__, w.encode("utf-8"))) for w in self.words.findall(text)]

    def chunk(self, text: str) -> bytes:
        """Ids of one chunk (little-endian, 32 bits each), kept for its next use unless it is long."""
        found = self.older.get(text)
        if found is None:
            found = self._encode_chunk(text)
        if len(text) <= LONGEST_KEPT:
            if self.known_bytes > self.memory // 4:
                self.older, self.known, self.known_bytes = self.known, {}, 0
            self.known[text] = found
            self.known_bytes += len(text) + len(found) + ENTRY_BYTES
        return found

    def _encode_chunk(self, text: str) -> bytes:
        ids: list[int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in self._words(part):
                    ids += self.encode_word(word)
        return b"".join(map(self.id_bytes.__getitem__, ids))

    def forget(self) -> None:
        """Give back the memory of kept chunks and tested pairs."""
        self.known, self.older, self.compatible, self.known_bytes = {}, {}, {}, 0

    def encode(self, text: str) -> bytes:
        known = self.known.get
        # A chunk's ids are empty only where it is itself empty or odd white space.
        return b"".join([known(c) or self.chunk(c) for c in text.replace("\n", " ").split(" ") if c])


@lru_cache(maxsize=1)
def worker_encoder(description: str) -> WordEncoder:
    """One encoder per Python worker; tasks leave it without the chunks they kept."""
    return WordEncoder(description)


@lru_cache(maxsize=1)
def token_texts(description: str) -> dict[int, str]:
    """The text of every token id."""
    spec = json.loads(description)
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def decode_ids(ids: list[int], texts: dict[int, str]) -> str:
    """Text of the ids: tokens joined by spaces, as the vocabulary names no other decoder."""
    return " ".join(map(texts.__getitem__, ids))


def _read(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def _parts(batches: Iterator[pa.Array], rows: int = 250) -> Iterator[pa.Array]:
    """Batches in parts of some rows, so that only a part's results are in memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids of each text as binary: little-endian unsigned 32-bit integers.

    A null or empty text has no ids. The vocabulary file is read here and sent
    to the executors.
    """
    description = _read(tokenizer_path)

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(description)
        for part in _parts(batches):
            yield pa.array([encoder.encode(t.as_py() or "") for t in part], pa.binary())
        encoder.forget()

    return encoded(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Text of binary token ids as made by ``encode``; null or no ids give an empty text."""
    description = _read(tokenizer_path)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import numpy as np

        texts = token_texts(description)  # no encoder: this may run beside one
        for batch in batches:
            yield pa.array([decode_ids(np.frombuffer(b.as_py() or b"", "<u4").tolist(), texts) for b in batch], pa.string())

    return decoded(ids)


def round_trip(text: Column, tokenizer_path: str) -> Column:
    """Struct of the token ``ids`` of each text, as ``encode`` gives them, and the ``text`` they decode to.

    Both steps share one Python worker, which needs less memory than one for each.
    """
    description = _read(tokenizer_path)

    @F.arrow_udf("ids binary, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import numpy as np

        encoder, texts = worker_encoder(description), token_texts(description)
        for part in _parts(batches):
            ids = pa.array([encoder.encode(t.as_py() or "") for t in part], pa.binary())
            decoded = pa.array([decode_ids(np.frombuffer(i.as_buffer() or b"", "<u4").tolist(), texts) for i in ids], pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])
        encoder.forget()

    return both(text)
