"""Near-duplicate vectors against all pairs, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from filingweave.llm import vector_duplicates

SCHEMA = "vec_id long, embedding array<double>, label int, hash int"


def _vectors(width: int) -> list[tuple]:
    """Groups of near and equal vectors, some of them right at the threshold, and odd ones."""
    rng, out = np.random.RandomState(3), []
    for group in range(12):
        centre = rng.randn(width)
        for k in range(14):
            noise = rng.randn(width) * np.linalg.norm(centre) / np.sqrt(width) * 0.2 * (k % 5) / 3
            out.append(((centre + noise) * (1 + k % 3)).tolist())
    out += [out[0]] * 9 + [[-0.0] * width, [0.0] * width, None, [float("nan")] * width, [1.0] + [None] * (width - 1), [1.0, 2.0], [2.0, 4.0]]
    return [(5 * k, v, None if k % 17 == 3 else k % 2, 0) for k, v in enumerate(out)]


def _all_pairs(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    links = {r[0]: set() for r in rows}
    good = [(k, np.array(v), label) for k, v, label, _ in rows
            if v is not None and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    for a, x, label in good:
        for b, y, other in good:
            if a != b and label == other and len(x) == len(y) and x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= least:
                links[a].add(b)
    out = {}
    for key in links:
        seen, todo = {key}, [key]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[key] = (len(links[key]), min(seen))
    return out


@pytest.mark.parametrize(("width", "block"), [(24, 8_192), (24, 20), (1_100, 8_192)])
def test_links_equal_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_duplicates, "TILE_ROWS", min(block // 2, 50))
    rows = _vectors(width)
    found = vector_duplicates.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = _all_pairs(rows, 0.98)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected and len(found) == len(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert any(n > 8 for n, _ in expected.values())


def test_the_error_bound_holds():
    rng = np.random.RandomState(5)
    unit = rng.randn(400, 30)
    unit[:20, 1:] *= 1e-4  # one large component leaves few codes to the others
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    code, scale, length, error = vector_duplicates.codes(unit)
    near = (code.astype(float) @ code.T) * scale[:, None] * scale
    assert (np.abs(near - unit @ unit.T) <= error[:, None] + length[:, None] * error + 1e-12).all()


def test_an_empty_table_gives_an_empty_result(spark):
    assert vector_duplicates.near_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
