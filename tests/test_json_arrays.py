"""Arrays that several tasks read, against Python's JSON module; all documents are made up."""

from __future__ import annotations

import gzip
import json
import random
import tempfile
from collections import Counter

import pytest

from paceline.sources import json_arrays, zones

MARKS = ["a", "}", "{", '"', "\\", ",", "[", "]", "é", "👩", " ", "\n"]


def _value(rng: random.Random, depth: int = 0):
    kind = rng.random()
    if kind < 0.3:
        return "".join(rng.choices(MARKS, k=rng.randrange(12)))
    if kind < 0.5 or depth > 3:
        return rng.choice([1, 2.5, None, True])
    items = [_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return items if kind < 0.75 else {"".join(rng.choices(MARKS, k=3)): item for item in items}


@pytest.mark.parametrize("range_bytes", [64, 333, 1 << 27])
def test_elements_do_not_depend_on_how_files_are_split(spark, range_bytes):
    rng, folder, want = random.Random(3), tempfile.mkdtemp(prefix="paceline-test-"), Counter()
    for number, indent in enumerate((None, 2, None)):
        elements = [_value(rng) for _ in range(60)] if number < 2 else []
        with open(f"{folder}/{number}.json", "w") as file:
            file.write(json.dumps(elements, indent=indent, ensure_ascii=number == 0) + "\n" * number)
        want.update(json.dumps(e, sort_keys=True) for e in elements)
    settings = {"spark.sql.files.maxPartitionBytes": str(range_bytes), "spark.sql.files.openCostInBytes": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = json_arrays.array_elements(spark, folder)
        assert found.rdd.getNumPartitions() > 10 or range_bytes > 333
        assert Counter(json.dumps(json.loads(r.element), sort_keys=True) for r in found.collect()) == want
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_malformed_elements_change_no_other_row(spark):
    folder = tempfile.mkdtemp(prefix="paceline-test-")
    with open(f"{folder}/a.json", "w") as file:
        file.write('[{"id": 1, "distance": 5}, 97, {"id": 2, "distance": "n/a"}, null, {"id": null, "more": {"x": [1]}}]')
    with open(f"{folder}/b.json", "w") as file:
        file.write('[{"id": 3, "distance": 7.5}, {"id": 4, "distance": 12')  # cut short
    rows = zones.read_json_array(spark, folder, "id BIGINT, distance DOUBLE", corrupt_column="bad").collect()
    assert sorted((r.id, r.distance) for r in rows if r.bad is None and r.id) == [(1, 5.0), (3, 7.5)]
    assert {r.bad for r in rows} == {None, "97", '{"id": 2, "distance": "n/a"}', "null", '{"id": 4, "distance": 12'}
    assert len(rows) == 7


def test_compressed_arrays_give_the_same_elements(spark):
    folder = tempfile.mkdtemp(prefix="paceline-test-")
    elements = [{"id": n, "name": "made up } , ]"} for n in range(5000)]
    for name, text in (("a", json.dumps(elements)), ("b", json.dumps(elements, indent=2) + "\n"), ("c", '[{"id": -1}, {"id": -2, "name": "cut')):
        with gzip.open(f"{folder}/{name}.json.gz", "wt") as file:
            file.write(text)
    rows = zones.read_json_array(spark, folder, "id BIGINT, name STRING", corrupt_column="bad").collect()
    assert Counter(r.id for r in rows if r.bad is None) == Counter({-1: 1, **{n: 2 for n in range(5000)}})
    assert [r.bad for r in rows if r.bad is not None] == ['{"id": -2, "name": "cut']


def test_compressed_arrays_are_read_once(spark):
    folder = tempfile.mkdtemp(prefix="paceline-test-")
    # Made up: escaped quotes and braces in strings, blanks, one long element, an empty array, and text behind an array.
    texts = ['[{"name": "a \\" } , ]"}, 97, [1, {"b": {}}],\t"c"\n]', "[]", " [ ] ", "[" + json.dumps({"long": [{"n": n} for n in range(25000)]}) + ", null] \n"]
    for number, text in enumerate(texts):
        with gzip.open(f"{folder}/{number}.json.gz", "wt") as file:
            file.write(text)
        with open(f"{folder}/{number}.json", "w") as file:
            file.write(text)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows all scans
    try:
        found = json_arrays.array_elements(spark, f"{folder}/*.gz")
        packed = Counter(r.element for r in found.collect())
        leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
        read = [leaves.apply(i).metrics().apply("numFiles").value() for i in range(leaves.size()) if "FileScan" in leaves.apply(i).toString()]
        assert sum(read) == len(texts)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert packed == Counter(r.element for r in json_arrays.array_elements(spark, f"{folder}/*.json").collect())
    assert len(packed) == 6
