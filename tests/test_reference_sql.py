"""Every query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from paceline.plans import queries
from paceline.plans.reference_sql import REFERENCE_SQL

from .compare import diff
from .conftest import data_root, duck

# Float results are compared to 9 significant digits: sums depend on row order.
NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference(spark, tables, name):
    folder = f"{data_root()}/{tables}"
    df = getattr(queries, name)(spark, folder)
    got = df.collect()
    con = duck(folder)
    rel = con.sql(REFERENCE_SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns], (rel.columns, df.columns)
    want = rel.fetchall()
    message = diff(got, want)
    assert not message, message
