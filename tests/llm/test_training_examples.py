"""Packing, fill-in-the-middle and whitening against plain versions on small made-up rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.llm import bpe, fill_in_middle, packing, token_counts, whitening


def test_long_chunks_are_not_kept():
    encoder = bpe.WordEncoder(bpe._read(token_counts.tokenizer_file("word_bpe_49k.json")), memory=100_000)
    for i in range(3000):
        encoder.encode(f"word{i} " + "longer" * 20 + str(i))
    kept = encoder.known | encoder.older
    assert "word2999" in kept and max(map(len, kept)) <= bpe.LONGEST_KEPT
    assert sum(len(k) + len(v) + bpe.ENTRY_BYTES for k, v in kept.items()) < 60_000


def test_neighbours_on_the_curve_touch():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        places = packing.curve_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_documents_of_one_kind_share_sequences(spark):
    path = token_counts.tokenizer_file("word_bpe_49k.json")
    kinds = ["river boat water fish lake", "engine wheel brake road tyre", "violin piano song choir tune"]
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(kinds[i % 3].split(), 40))) for i in range(300)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path, length=256)
    shared = pieces.groupBy("sequence_id").agg(F.countDistinct(F.col("doc_id") % 3).alias("kinds")).collect()
    # Six documents in an order of chance are all of one kind in 1 of 243 sequences.
    assert sum(r.kinds == 1 for r in shared) > 0.5 * len(shared)


def test_boundary_sets_select_like_a_list():
    rng = np.random.default_rng(5)
    parts = [np.arange(70_000), 200_000 + np.flatnonzero(rng.random(60_000) < 0.5), 300_000 + np.flatnonzero(rng.random(90_000) < 0.01)]
    offsets = np.concatenate(parts)
    boundaries = fill_in_middle.BoundarySet(offsets)
    assert {type(c) for c in boundaries.containers} == {fill_in_middle.Runs, fill_in_middle.Bitmap, fill_in_middle.Values}
    ranks = [0, len(offsets) - 1, *rng.integers(0, len(offsets), 3000).tolist(), *range(65_530, 65_540)]
    assert len(boundaries) == len(offsets) and [boundaries.select(r) for r in ranks] == offsets[ranks].tolist()


@pytest.mark.parametrize("hot", [0, 400])
def test_whitened_vectors_equal_an_eigendecomposition(spark, hot):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((300, 12)) @ np.diag(2.0 ** np.arange(12)) @ rng.standard_normal((12, 12)) * 50).astype(int) + 10**6
    x[:, 3] = 7  # a dimension without variance
    x = np.concatenate([x, np.repeat(x[:1], hot, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, None), (1, []), (2, [1, 2])]  # left out
    found = whitening.whiten(spark.createDataFrame(rows, "component long, vector array<long>").withColumnRenamed("component", "id")
                             .repartition(4), "id", "vector", components=20).toPandas()
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1][:11], directions[:, ::-1][:, :11]
    want = centred @ directions / np.sqrt(variances)
    got = found.pivot(index="id", columns="component", values="whitened").loc[range(n)].to_numpy()
    assert got.shape == want.shape
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-6
    assert found.identity_error.max() < 1e-9 and (found.n == n).all()
    assert np.allclose(found.groupby("component").explained.first(), variances / np.trace(centred.T @ centred / n), rtol=1e-8)
    assert (found.groupby("id").deviation.first().loc[range(n)] == ((n * x - sums) ** 2).sum(axis=1)).all()


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [4, 5]) for i in range(9)], "id long, vector array<long>")
    assert whitening.whiten(same, "id", "vector").count() == whitening.whiten(same.limit(0), "id", "vector").count() == 0
