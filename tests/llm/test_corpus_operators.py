"""Operators that compare documents, against brute-force versions on small made-up corpora."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paceline.llm import decontamination, fingerprints, lm_scoring, secret_scan, simhash, suffix_dedup, token_counts
from paceline.operators.components import connected_components

SCHEMA = "doc_id long, text string, chunk int, id string"  # the last two clash with names used inside


def corpus(seed=3):
    """Texts of few words with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = ["river", "Stone", "blue", "été", "kind", "over", "run", "seven", "quiet", "map"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = text(40)
    texts = [None, "", " ", "one", "one two", "ab" * 400, "ab" * 400]
    for _ in range(12):
        body = text(rng.randint(5, 90))
        texts += [body, body, body.replace("blue", "green", 1), text(9) + shared + text(9)]
    return [(i * 3, t, 1, "x") for i, t in enumerate(texts)]


def test_repeated_strings_are_removed(spark):
    rows = corpus() + [(6, "ab" * 300, 0, None), (None, "river stone " * 30, 0, None)]
    seen, want = {}, Counter()
    for number, (doc, text) in enumerate(sorted(((r[0] if r[0] is not None else -1, r[1] or "") for r in rows))):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen.setdefault(data[i:i + 100], (number, i)) != (number, i):
                gone[i:i + 100] = b"\1" * 100
        want[doc, len(data), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]),
             bytes(c for c, g in zip(data, gone) if not g)] += 1
    for chunk, common in ((1000, 5000), (8 << 20, 5000), (1000, 3), (8 << 20, 0)):
        got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA), chunk_bytes=chunk, common=common).collect()
        assert Counter((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_strings_around_a_common_line_spread_over_buckets():
    rng, line = random.Random(5), "the same made-up line stands in each of these documents, between other letters "
    noise = lambda: "".join(rng.choice("abcdefgh ") for _ in range(120))
    texts = [noise() + line + noise() for _ in range(300)]
    chunk = suffix_dedup.Chunk(pa.table({"id": range(300), "copy": [0] * 300, "text": texts}), 100)
    keys, counts = np.unique(chunk.runs["key"], return_counts=True)
    assert counts.max() > 100 and not chunk.repeats().any()
    windows, repeated = chunk.windows(np.flatnonzero(chunk.runs["key"] == keys[counts.argmax()]))
    shares = np.array([end - begin for _, begin, end in suffix_dedup._by_bucket(windows["first"], 8)[1]]) / len(windows)
    assert len(repeated) == 0 and len(shares) == 8 and shares.max() < 0.2


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("crowded", [4, 64])
def test_close_fingerprints_are_all_linked(spark, distance, crowded):
    rng = random.Random(distance)
    values = set()
    for _ in range(8):
        centre = rng.getrandbits(64)
        for _ in range(40):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                value ^= 1 << bit
            values.add(value - (1 << 64) if value >> 63 else value)
    differ = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count()
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance, crowded)
    links = [tuple(r) for r in pairs.collect()]
    assert all(differ(a, b) <= distance for a, b in links)
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[find(a)] = find(b)
    assert all(find(a) == find(b) for a, b in itertools.combinations(values, 2) if differ(a, b) <= distance)


def test_near_duplicates_of_odd_rows(spark):
    rows = spark.createDataFrame(corpus(), SCHEMA)
    found = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    assert found[0].fingerprint == found[3].fingerprint == found[6].fingerprint == 0
    assert {found[i].component for i in (0, 3, 6)} == {0}
    assert found[24].component == found[21].component
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    assert {r.component for r in connected_components(chain).collect()} == {0}


@pytest.mark.parametrize("shortest", [12, 3])
def test_benchmark_passages(spark, shortest):
    rows = corpus()
    items = [("b1", rows[10][1]), ("b2", rows[14][1]), ("b3", None), ("b4", "..."), (None, "x"), ("b5", " ".join(rows[15][1].split()[:shortest]))]
    items = [i for i in items if i[0]]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(name)
    want = {}
    for doc, text, *_ in rows:
        words, hit, names = split(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        want[doc] = len(words), len(hit), sorted(names)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.benchmark_overlap(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == want
    assert decontamination.benchmark_overlap(spark.createDataFrame(rows, SCHEMA), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_sketches_estimate_sets(spark):
    a, b = (" ".join(f"w{i}" for i in range(*r)) for r in ((0, 3000), (1000, 4000)))
    row = spark.createDataFrame([(a, b, None)], "a string, b string, n string").select(
        *(fingerprints.sketch(F.col(c)).alias(c) for c in "abn")).select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
        fingerprints.distinct_shingles(F.col("a")), fingerprints.resemblance(F.col("n"), F.col("n")),
        fingerprints.resemblance(F.col("a"), F.col("n"))).first()
    assert abs(row[0] - 0.5) < 0.15 and abs(row[1] - 0.67) < 0.2 and abs(row[2] / 2996 - 1) < 0.3 and row[3] == 1 and row[4] == 0


@pytest.mark.parametrize("parts", [1, 4, 50])
def test_next_row_over_ranges(spark, parts):
    rows = [(i, str(i)) for i in random.Random(1).sample(range(-500, 500), 60)]
    ranged = fingerprints.with_next(spark.createDataFrame(rows, "n long, v string"), "n", "v", parts)
    got = {r.n: r.next for r in ranged.withColumn("next", F.lead("v").over(fingerprints.in_ranges("n", "v"))).where("guest = 0").collect()}
    order = sorted((n for n, _ in rows), reverse=True)
    assert got == {n: str(order[(i + 1) % len(order)]) for i, n in enumerate(order)}


def test_lattice_sums_over_all_segmentations():
    chances = {"▁": .1, "a": .2, "b": .1, "ab": .2, "▁a": .1, "ba": .3}
    total = lambda t: 1.0 if not t else sum(p * total(t[len(piece):]) for piece, p in chances.items() if t.startswith(piece))
    model = lm_scoring.PieceModel.start(list(chances), np.log(list(chances.values())))
    words = [b"ab", b"abab", b"aabbaab", b"b", b"a" * 70]
    assert np.allclose(model.lattice(words)[0][:4], [math.log(total("▁" + w.decode())) for w in words[:4]])


def test_expected_uses_of_pieces(monkeypatch):
    chances = {"▁": .1, "a": .2, "b": .1, "ab": .2, "▁a": .1, "ba": .3}
    names, words, weights = list(chances), [b"ab", b"abab", b"aabbaab", b"b"], [1.0, 2.0, 0.5, 3.0]

    def cuts(text):
        if not text:
            yield []
        for piece in names:
            if text.startswith(piece):
                yield from ([piece, *rest] for rest in cuts(text[len(piece):]))

    want = Counter()
    for word, weight in zip(words, weights):
        ways = [(way, math.prod(chances[p] for p in way)) for way in cuts("▁" + word.decode())]
        for way, chance in ways:
            for piece in way:
                want[piece] += weight * chance / sum(c for _, c in ways)
    model = lm_scoring.PieceModel.start(names, np.log(list(chances.values())))
    place = np.searchsorted(model.hashes, np.array([lm_scoring._hash(n) for n in names], np.uint64))
    for group in (lm_scoring.GROUP, 1):  # side by side, and a word in several blocks
        monkeypatch.setattr(lm_scoring, "GROUP", group)
        assert np.allclose(model.lattice(words, np.array(weights))[1][place], [want[n] for n in names])


def test_very_long_words_are_scored_as_a_whole():
    model = lm_scoring.PieceModel.start(["▁", "a", "b"], np.log([.5, .3, .2]))
    length = lm_scoring.GROUP + 1000
    score, uses = model.lattice([b"ab" * (length // 2) + "é".encode()], np.ones(1))
    unknown = -10 - math.log(lm_scoring.CHARACTERS)
    assert math.isclose(score[0], math.log(.5) + length // 2 * math.log(.06) + unknown)
    assert math.isclose(uses.sum(), length + 2, rel_tol=1e-5)  # sums of a million leave rounding errors


def test_word_counts_behind_the_scores(spark):
    rows = spark.createDataFrame(corpus(), SCHEMA)
    training = rows.where("doc_id % 2 = 0")
    tokens = {r[0]: [*lm_scoring.words_of(r[1]), None] for r in corpus()}
    counts = Counter(t for doc, words in tokens.items() if doc % 2 == 0 for t in words)
    total, distinct = sum(counts.values()), len(counts)
    path = token_counts.tokenizer_file("piece_bpe_32k.model")
    for r in lm_scoring.score_documents(rows, training, path).collect():
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base) and r.score < 0
    assert lm_scoring.score_documents(rows.limit(0), training, path).count() == 0


def test_next_document_of_ids_beyond_doubles(spark):
    rows = [(2 ** 62 + 3 * i, str(i)) for i in range(60)]
    ranged = fingerprints.with_next(spark.createDataFrame(rows, "n long, v string"), "n", "v", 6)
    got = ranged.withColumn("next", F.lead("v").over(fingerprints.in_ranges("n", "v"))).where("guest = 0").collect()
    assert {r.v: r.next for r in got} == {str(i): str((i - 1) % 60) for i in range(60)}


def test_pipeline_stages_tell_rows_with_one_id_apart(spark, tmp_path):
    # Made-up documents.
    passage = "twelve quiet rivers run over seven blue stones near the old map"
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = ["a kind house stands on the green hill", "seven ships sail far beyond the northern harbour wall"]
    rows = [(i, t, n) for i in (None, 7) for n, t in enumerate([f"so {passage} it says", *clean])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long")
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter((i, t) for i in (None, 7) for t in clean)
    single = corpus_pipeline.one_of_each(spark, docs.withColumn("doc_id", F.lit(7).cast("long")), str(tmp_path))
    assert sorted(r.text for r in single.collect()) == sorted({r[1] for r in rows})
    named = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert {r.doc_id for r in named.collect()} == {7} and named.count() == 3
    assert kept.columns == single.columns == named.columns == docs.columns


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    # Made-up documents and credentials, with columns named like those used inside.
    spark.createDataFrame([("a", "unrelated")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, f"the river number {i} runs past token=abcdefgh{i}2345678", "en", {"k": i}, i, "x", "y") for i in range(40)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None, None, None)],
                                 "doc_id long, text string, lang string, more map<string,int>, n_chars long, found string, secrets string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            assert stage(spark, given, str(tmp_path)).columns == docs.columns
    masked = corpus_pipeline.without_secrets(spark, docs, str(tmp_path)).where("doc_id = 3").first()
    assert "abcdefgh" not in masked.text and (masked.n_chars, masked.found, masked.secrets) == (len(masked.text), "x", "y")


def test_texts_with_letters_stay_where_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "río", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_short_and_unnamed_benchmark_items(spark):
    benchmark = spark.createDataFrame([("a", "Zebra"), ("b", "two words"), (None, "nameless item of five words"), ("c", "one two three four five six seven")],
                                      "item_id string, text string")
    texts = ["a zebra, a zebra", "two other words", "such two words", "the nameless item of five words", "0 one two three four five six seven 8", "none"]
    got = decontamination.benchmark_overlap(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in got} == {0: (2, ["a"]), 1: (0, []), 2: (2, ["b"]), 3: (5, []), 4: (7, ["c"]), 5: (0, [])}


def test_labelled_tokens_of_documents_with_any_column(spark):
    # Invented credentials.
    rows = [(i, "token=abcdefgh12345678" if i % 2 else "plainwords again", {"k": i}) for i in range(40)] + [(None, None, None)]
    found = secret_scan.labelled_tokens(spark.createDataFrame(rows, "doc_id long, text string, more map<string,int>")).groupBy("random").count()
    assert dict(found.collect()) == {True: 20, False: 20}
