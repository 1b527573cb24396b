"""Toxicity: abusive terms, misspelled ones included, weighed by their context.

A lexicon of abusive terms is learned from labelled documents. Its trie is
intersected with Levenshtein automata: states that read a word letter by letter
and end in the terms within one edit of it. A state is made when a word first leads
to it, so neither the number of terms nor that of letters is bounded. Each
distinct word of a batch is read once. Scripts without spaces between words are
read in pairs of letters.

Every hit is counted by term, number of edits and context. The context is a
window of characters around the word: quotation marks on both sides mean that it is reported, not said.
How much each combination speaks for a toxic text is learned from the same
labels, so a term that clean texts merely quote, or a near miss that is an
ordinary word, weighs little or nothing. Combinations that the labelled texts lack
take the evidence of the exact term, less a share for the edits. A last regression on the same labels sets
the sum of a text's hits against its length: in a long text a lone hit may be chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTES = "\"'«»“”„‘’‹›「」『』"
PORTION = 1 << 21  # characters handled at once
# First and last code points that are no letters of lower-case words: white space, punctuation, signs.
BREAKS = [(0, 0x2F), (0x3A, 0x60), (0x7B, 0xA9), (0xAB, 0xB4), (0xB6, 0xB9), (0xBB, 0xBF), (0xD7, 0xD7), (0xF7, 0xF7), (0x60C, 0x60C),
          (0x61B, 0x61F), (0x6D4, 0x6D4), (0x964, 0x965), (0x2000, 0x206F), (0x3000, 0x3004), (0x3008, 0x3020), (0x30FB, 0x30FB),
          (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]
# Thai to Lao, Myanmar, Khmer, kana, Chinese characters.
UNSPACED = [(0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FA), (0x30FC, 0x30FF),
            (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
SHORTEST_MISSPELLED = 5


def _ranges(ranges: list[tuple[int, int]]) -> str:
    return "".join(f"\\x{{{first:X}}}-\\x{{{last:X}}}" for first, last in ranges)


WORDS = (f"([^{_ranges(BREAKS + UNSPACED)}]+)", f"(?=([{_ranges(UNSPACED)}]{{2}}))")  # and pairs, which overlap


@lru_cache(maxsize=1)
def _kinds_of_letters() -> np.ndarray:
    """For every code point: 0 ends a word, 1 is a letter, 2 a letter of a script without spaces."""
    kinds = np.ones(0x110000, np.uint8)
    for kind, ranges in ((0, BREAKS), (2, UNSPACED)):
        for first, last in ranges:
            kinds[first:last + 1] = kind
    return kinds


class State:
    """Places in the trie, each with the edits made so far, and the states that follow by letter ("" for all others)."""

    def __init__(self, places: frozenset[tuple[int, int]], letters: set[str], found: tuple[int, int]) -> None:
        self.places, self.letters, self.found = places, letters, found
        self.following: dict[str, State] = {}


class TermAutomaton:
    """Accepts every term, and every word one edit from a term of five and more letters."""

    def __init__(self, lexicon: tuple[str, ...]) -> None:
        self.longest = max(map(len, lexicon), default=0) + 1
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.tolerant = [False]  # whether a long enough term lies below the trie node or ends there
        self.long = [len(term) >= SHORTEST_MISSPELLED for term in lexicon]
        for number, term in enumerate(lexicon):
            node = 0
            for c in term:
                self.tolerant[node] |= self.long[number]
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.tolerant.append(False)
                node = self.children[node][c]
            self.tolerant[node] |= self.long[number]
            self.ends[node] = number
        self.states: dict[frozenset[tuple[int, int]], State] = {}
        self.start = self._state({(0, 0)})

    def _edited(self, node: int) -> set[tuple[int, int]]:
        return {(child, 1) for child in self.children[node].values() if self.tolerant[child]}

    def _state(self, places: set[tuple[int, int]]) -> State:
        for node in [node for node, edits in places if edits == 0]:
            places |= self._edited(node)  # a letter missing from the word
        key = frozenset(places)
        if key not in self.states:
            found = min(((edits, self.ends[node]) for node, edits in key if node in self.ends
                         and (edits == 0 or self.long[self.ends[node]])), default=(0, -1))
            self.states[key] = State(key, {c for node, _ in key for c in self.children[node]}, found[::-1])
        return self.states[key]

    def _next(self, state: State, letter: str) -> State:
        after: set[tuple[int, int]] = set()
        for node, edits in state.places:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if edits == 0 and self.tolerant[node]:
                after |= {(node, 1)} | self._edited(node)  # a letter too many, or another letter
        return self._state(after)

    def find(self, word: str) -> tuple[int, int]:
        """Number of the nearest term and the edits to it; -1 if none is near."""
        state = self.start
        for c in word:
            letter = c if c in state.letters else ""
            if letter not in state.following:
                state.following[letter] = self._next(state, letter)
            state = state.following[letter]
            if not state.places:
                break
        return state.found


@lru_cache(maxsize=2)
def build_automaton(lexicon: tuple[str, ...]) -> TermAutomaton:
    return TermAutomaton(lexicon)


def hits(texts: list[str | None], automaton: TermAutomaton, window: int = 40) -> Iterator[tuple[int, int, int, int]]:
    """(row, term, edits, quoted) for every word near a term; quoted if quotation marks stand on both sides."""
    rows = [i for i, t in enumerate(texts) if t]
    while rows:
        taken, size = [], 0
        while rows and size < PORTION:
            taken.append(rows.pop(0))
            size += len(texts[taken[-1]])
        joined = ("\n" * window).join(["", *(texts[i].lower() for i in taken), ""])
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        starts_of = np.cumsum([window] + [len(texts[i].lower()) + window for i in taken])
        kinds = _kinds_of_letters()[codes]
        inside = kinds == 1
        borders = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        pairs = np.flatnonzero((kinds[1:] == 2) & (kinds[:-1] == 2))
        starts, ends = np.concatenate((borders[::2], pairs)), np.concatenate((borders[1::2], pairs + 2))
        short = ends - starts <= automaton.longest
        starts, ends = starts[short], ends[short]
        keys, alive = np.zeros(len(starts), np.uint64), np.arange(len(starts))
        for step in range(automaton.longest):
            alive = alive[starts[alive] + step < ends[alive]]
            if not len(alive):
                break
            keys[alive] = (keys[alive] + codes[starts[alive] + step] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        _, first, word = np.unique(keys, return_index=True, return_inverse=True)
        found = np.array([automaton.find(joined[starts[i]:ends[i]]) for i in first], np.int64).reshape(-1, 2)
        for at in np.flatnonzero(found[word, 0] >= 0):
            begin, end = int(starts[at]), int(ends[at])
            quoted = (any(q in joined[begin - window:begin] for q in QUOTES)
                      and any(q in joined[end:end + window] for q in QUOTES))
            row = taken[int(np.searchsorted(starts_of, begin, "right")) - 1]
            yield row, int(found[word[at], 0]), int(found[word[at], 1]), int(quoted)


@dataclass
class ToxicityModel:
    """The lexicon, the evidence that each kind of hit adds, and how the log-odds of a text follow.

    They are ``prior`` plus the evidence and the logarithm of the text's length, each times its weight.
    """

    lexicon: tuple[str, ...] = ()
    prior: float = -3.0
    evidence: dict[tuple[int, int, int], float] = field(default_factory=dict)
    evidence_weight: float = 1.0
    length_weight: float = 0.0


def learn_lexicon(samples: DataFrame, min_texts: int = 3, min_ratio: float = 3.0) -> tuple[str, ...]:
    """All words that mark toxic documents, from (text, toxic) rows.

    A term occurs in at least min_texts toxic documents, however many there are, so that
    rare languages have terms too. Its share of them is at least e ** min_ratio times
    its share of the others.
    """
    totals = {r["toxic"]: r["count"] for r in samples.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad:
        return ()
    word = F.explode(F.array_distinct(F.concat(*(
        F.regexp_extract_all(F.lower("text"), F.lit(words), F.lit(1)) for words in WORDS)))).alias("word")
    counted = (samples.select("toxic", word).groupBy("word")
               .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    ratio = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    chosen = (counted.where((F.col("bad") >= min_texts) & (ratio >= min_ratio) & (F.length("word") > 1))
              .select("word").collect())
    return tuple(sorted(r["word"] for r in chosen))


def with_unseen(known: dict[tuple[int, int, int], float], seen: dict[tuple[int, int, int], tuple[int, int]],
                speaks: Callable[[tuple[int, int]], float]) -> dict[tuple[int, int, int], float]:
    """Add the kinds of hits that no labelled text has, from what all terms have in common.

    seen holds the toxic and the clean texts with each kind. A misspelled term counts
    like the exact one, times the share of terms among all words read as terms: the more
    ordinary words lie near terms, the less an unknown near miss says.
    """
    said = sum(bad for (_, edits, _), (bad, _) in seen.items() if not edits)
    ordinary = sum(good for (_, edits, _), (_, good) in seen.items() if edits)
    quotations = [hit for (_, edits, quoted), hit in seen.items() if quoted and not edits]
    result = dict(known)
    for term in {term for term, edits, _ in seen if not edits}:
        plain = result.setdefault((term, 0, 0), known.get((term, 0, 1), 0.0))
        result.setdefault((term, 0, 1), min(plain, speaks(tuple(map(sum, zip(*quotations))))) if quotations else plain)
        for quoted in (0, 1):
            result.setdefault((term, 1, quoted), result[term, 0, quoted] * said / (said + ordinary + 1))
    return result


def train(samples: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn the lexicon and what its hits mean from labelled rows (toxic 0 or 1)."""
    samples = samples.select(F.coalesce(text, F.lit("")).alias("text"), F.col(toxic).cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1))
    lexicon = learn_lexicon(samples)
    totals = {r["toxic"]: r["count"] for r in samples.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(lexicon)
        for batch in batches:
            labels = batch.column(1).to_pylist()
            found = sorted(set(hits(batch.column(0).to_pylist(), automaton)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([labels[h[0]] for h in found], pa.int32())]
                + [pa.array([h[i] for h in found], pa.int32()) for i in (1, 2, 3)], ["toxic", "term", "edits", "quoted"])

    counted = (samples.mapInArrow(kinds, "toxic int, term int, edits int, quoted int").groupBy("term", "edits", "quoted")
               .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).collect()) if lexicon else []
    # Two chance hits, spread over both sides alike, so that rare kinds add little.
    share = lambda count, total: math.log((count + 2 * total / (bad + good)) / (total + 1))
    seen = {(r["term"], r["edits"], r["quoted"]): (r["bad"], r["good"]) for r in counted}
    speaks = lambda hit: share(hit[0], bad) - share(hit[1], good)
    model = ToxicityModel(lexicon, math.log((bad + 0.5) / (good + 0.5)), with_unseen(
        {kind: speaks(hit) for kind, hit in seen.items()}, seen, speaks))
    if not (lexicon and good):
        return model
    features = array_to_vector(F.array(*signals(F.col("text"), model)))
    # Both labels weigh the same in all, so that the score doesn't depend on how rare toxic texts are.
    weight = F.when(F.col("toxic") == 1, good / bad).otherwise(1.0)
    fitted = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=0.001).fit(
        samples.select("toxic", weight.alias("weight"), features.alias("features")))
    weights = fitted.coefficients.toArray().tolist()
    return replace(model, prior=fitted.intercept, evidence_weight=weights[0], length_weight=weights[1])


def evidence(text: Column, model: ToxicityModel) -> Column:
    """Sum of what the different kinds of hits in a text add; 0 for null and empty texts."""
    @F.arrow_udf("double")
    def summed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(model.lexicon)
        for batch in batches:
            sums = np.zeros(len(batch))
            for row, *kind in set(hits(batch.to_pylist(), automaton)):
                sums[row] += model.evidence.get(tuple(kind), 0.0)
            yield pa.array(sums)

    return summed(text)


def signals(text: Column, model: ToxicityModel) -> tuple[Column, Column]:
    """Evidence of a text, and the logarithm of its length if it has any evidence, else 0."""
    total = evidence(text, model)
    return total, F.when(total != 0, F.log1p(F.length(text).cast("double"))).otherwise(0.0)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; null, empty and all other texts without hits get the prior."""
    total, length = signals(text, model)
    return 1 / (1 + F.exp(-(model.prior + model.evidence_weight * total + model.length_weight * length)))
