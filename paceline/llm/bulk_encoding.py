"""Byte-pair encoding of many texts at once, by rounds of merges over arrays.

Texts repeat their common words but also bring new ones all the time, and those
cost most. The new chunks of a batch (text between plain spaces or line ends) are
therefore encoded together: each round merges, in every word at once, the leftmost
pair of lowest rank, as the usual encoder does word by word. Chunks met before are
looked up. The ids are those of ``bpe.WordEncoder``, which also takes the few chunks
that need the tokenizer's own tables.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np

from paceline.llm import bpe

SEPARATOR = "\0"
# Chunks that are encoded one by one: long, with letters on which Unicode editions differ, or with special strings.
APART = re.compile(f".{{{bpe.LONGEST_KEPT + 1}}}|[{SEPARATOR}{chr(ord(bpe.LAST_SETTLED) + 1)}-\U0010ffff]|<\\|", re.DOTALL)
NO_MERGE = np.iinfo(np.int32).max
# Words of similar length share an array, so that short ones don't pay for long ones.
LENGTH_STEPS = (4, 7, 10, 14, 20, 32, 64, 128, 4 * bpe.LONGEST_KEPT)


class BulkEncoder(bpe.WordEncoder):
    """Encoder of whole batches for a vocabulary with word ends."""

    def __init__(self, description: str, memory: int = 96 << 20) -> None:
        super().__init__(description, memory)
        self.long: list[str] = []  # forgotten after each batch
        model = json.loads(description)["model"]
        vocabulary = model["vocab"]
        self.first_ids = np.array([vocabulary[self.characters[b]] for b in range(256)], np.int64)
        self.last_ids = np.array([vocabulary[self.characters[b] + bpe.WORD_END] for b in range(256)], np.int64)
        pairs = np.array([(vocabulary[a] << 32 | vocabulary[b], vocabulary[a + b]) for a, b in map(tuple, model["merges"])], np.int64)
        self.pairs, self.ranks = np.unique(pairs[:, 0], return_index=True)
        self.ranks = self.ranks.astype(np.int32)
        self.wholes = pairs[:, 1]
        # Ranks of the pairs of two bytes, the second one inside or at the end of a word.
        left = np.repeat(self.first_ids, 256)
        self.byte_pairs = self._pair_ranks(left, np.tile(self.first_ids, 256))
        self.end_pairs = self._pair_ranks(left, np.tile(self.last_ids, 256))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), self.pairs.size - 1)
        return np.where(self.pairs[place] == pair, self.ranks[place], NO_MERGE)

    def _merge(self, tokens: np.ndarray, ranks: np.ndarray, width: int) -> np.ndarray:
        """Merge all words of a table as far as they go.

        A word is a row, with -1 after its end; ``ranks`` are those of each token and the next
        one. -1 also takes the place of what merged away.
        """
        rows = np.arange(tokens.shape[0])
        flat = tokens.reshape(-1)
        after = np.tile(np.arange(1, width + 1), (rows.size, 1))  # the next token still there
        before = after - 2
        while rows.size:
            at = ranks[rows].argmin(axis=1)
            rank = ranks[rows, at]
            going = rank < NO_MERGE
            rows, at, rank = rows[going], at[going], rank[going]
            gone = after[rows, at]
            follower = after[rows, gone]
            tokens[rows, at], tokens[rows, gone] = self.wholes[rank], -1
            ranks[rows, gone] = NO_MERGE
            after[rows, at] = follower
            inside = follower < width
            before[rows[inside], follower[inside]] = at[inside]
            right = np.where(inside, flat[rows * width + np.minimum(follower, width - 1)], -1)
            ranks[rows, at] = self._pair_ranks(tokens[rows, at], right)
            earlier = before[rows, at]
            led = earlier >= 0
            ranks[rows[led], earlier[led]] = self._pair_ranks(tokens[rows[led], earlier[led]], tokens[rows[led], at[led]])
        return tokens

    def _encode_words(self, joined: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words that line ends separate, and how many each word has."""
        symbols = np.frombuffer(joined + b"\n", np.uint8)
        ends = np.flatnonzero(symbols == 10)
        starts = np.append(0, ends[:-1] + 1)
        lengths = ends - starts
        counts = np.zeros(lengths.size, np.int64)
        parts, owners = [], []
        least = 0
        for width in LENGTH_STEPS:
            words = np.flatnonzero((lengths > least) & (lengths <= width))
            least = width
            if words.size:
                column = np.arange(width)
                inside = column < lengths[words, None]
                byte = symbols[np.minimum(starts[words, None] + column, symbols.size - 1)].astype(np.int64)
                tokens = np.where(inside, self.first_ids[byte], -1)
                last = lengths[words] - 1
                row = np.arange(words.size)
                tokens[row, last] = self.last_ids[byte[row, last]]
                pair = byte[:, :-1] << 8 | byte[:, 1:]
                ranks = np.full(byte.shape, NO_MERGE, np.int32)
                ranks[:, :-1] = np.where(inside[:, 1:], self.byte_pairs[pair], NO_MERGE)
                longer = row[last > 0]
                ranks[longer, last[longer] - 1] = self.end_pairs[pair[longer, last[longer] - 1]]
                tokens = self._merge(tokens, ranks, width)
                kept = tokens >= 0
                counts[words] = kept.sum(axis=1)
                parts.append(tokens[kept])
                owners.append(np.repeat(words, counts[words]))
        if not parts:
            return np.zeros(0, np.int64), counts
        return np.concatenate(parts)[np.argsort(np.concatenate(owners), kind="stable")], counts

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks not met before and keep their ids."""
        apart = list(filter(APART.search, chunks))
        for chunk in apart:
            self.known[chunk] = self._encode_chunk(chunk)
        self.long += [chunk for chunk in apart if len(chunk) > bpe.LONGEST_KEPT]
        plain = list(set(chunks).difference(apart)) if apart else chunks
        if plain:
            text = unicodedata.normalize("NFC", f" {SEPARATOR} ".join(plain)).lower()
            joined = "\n".join(self.words.findall(text)).encode("utf-8")
            ids, counts = self._encode_words(joined)
            # The separators stand as words of their own and tell the chunks apart.
            lines = np.frombuffer(b"\n" + joined + b"\n", np.uint8)
            separators = np.flatnonzero(lines == 0)
            word_of = np.cumsum(lines == 10)[separators] - 1
            ends = np.append(0, np.cumsum(counts))
            content = ids.astype("<u4").tobytes()
            starts = [0, *(4 * ends[word_of + 1]).tolist()]
            stops = [*(4 * ends[word_of]).tolist(), len(content)]
            self.known.update(zip(plain, [content[a:b] for a, b in zip(starts, stops)]))
        self.known_bytes += sum(map(len, chunks)) * 3 + len(chunks) * bpe.ENTRY_BYTES

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text: little-endian, 32 bits each."""
        if self.known_bytes > self.memory:
            self.known, self.known_bytes = {"": b""}, 0
        self.known[""] = b""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(list(set().union(*split).difference(self.known)))
        done = [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]
        for chunk in self.long:
            del self.known[chunk]
        self.long = []
        return done


@lru_cache(maxsize=1)
def worker_encoder(description: str) -> BulkEncoder:
    """One encoder per Python worker, so that later tasks start with its known chunks."""
    return BulkEncoder(description)
