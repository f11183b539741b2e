"""Links between vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from claimsight.llm.vector_links import link_vectors


def all_pairs(rows: list[tuple], cosine: float) -> dict[int, tuple]:
    """Links and component of each id, from every pair."""
    def linked(a, b):
        if a[2] is None or a[2] != b[2] or a[1] is None or b[1] is None or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array([np.nan if v is None else v for v in r[1]], float) for r in (a, b))
        with np.errstate(invalid="ignore", divide="ignore"):
            return bool(x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine)
    near = {a[0]: [b[0] for b in rows if b is not a and linked(a, b)] for a in rows}
    least = {i: i for i in near}
    for _ in rows:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in near}
    return {i: (len(near[i]), least[i], least[i] == i) for i in near}


def clustered(seed: int, dimensions: int, noise: float) -> list[tuple]:
    """Vectors around a few centres, some of them equal; made up for the test."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, dimensions))
    rows = []
    for i in range(150):
        spread = rng.choice([0, noise, 3 * noise])
        v = centres[rng.integers(6)] + spread * rng.standard_normal(dimensions)
        rows.append((i, [float(x) for x in v * rng.choice([1, 1, 5])], int(rng.integers(2))))
    return rows


@pytest.mark.parametrize("dimensions,cell_rows,element", [
    (64, 32_768, "float"), (40, 20, "double"), (3, 8, "double")])
def test_links_equal_all_pairs(spark, dimensions, cell_rows, element):
    rows = clustered(dimensions, dimensions, 0.12)
    if element == "float":
        rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    rows += [(900, None, 1), (901, [0.0] * dimensions, 1), (902, [None] * dimensions, 1),
             (903, [float("nan")] * dimensions, 1), (904, rows[0][1], None), (905, [1.0], 1),
             (906, [2.0], 1), (907, [], 1), (908, [float("inf")] * dimensions, 1)]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{element}>, label int")
    found = link_vectors(table.selectExpr("*", "1 as node", "'x' as code"), cell_rows=cell_rows)
    want = all_pairs(rows, 0.98)
    assert sum(n for n, _, _ in want.values()) > 300
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want


def test_repeated_rows_and_empty_tables(spark):
    rows = [(None, [1.0, 2.0], 1), (4, [1.0, 2.0], 1), (4, [1.0, 2.0], 1), (4, None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted((tuple(r) for r in link_vectors(table).collect()), key=repr)
    assert found == [(4, 0, 4, True), (4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
    assert link_vectors(table.limit(0)).count() == 0
