"""Searches over vectors that are large, of very different lengths, or share a key; rows made up here."""

import numpy as np
import pytest

from commute_rewards.llm import inner_product, neighbours

KINDS = "vec_id long, embedding array<double>"


def _best(rows, every, most):
    whole = {i: [int(np.floor(256 * x)) if abs(x) < 2**40 else 256 * int(x) for x in v] for i, v in rows.items()}
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:most], 1))


def test_products_of_vectors_of_all_lengths(spark, monkeypatch):
    for name, value in {"CANDIDATES": 40, "QUERIES": 7, "BLOCK": 16, "PAIRS": 64, "LONGEST": 30}.items():
        monkeypatch.setattr(inner_product, name, value)
    rng = np.random.default_rng(2)
    rows = {i: (rng.normal(size=6) * 10.0 ** rng.integers(-3, 4)).tolist() for i in range(900)}
    rows[13] = [3.0 * 2**24, -1.0, 0.0, 0.0, 0.0, 2.5]  # beyond exact 64-bit products of the whole table
    table = spark.createDataFrame(list(rows.items()), KINDS).repartition(5)
    got = inner_product.top_inner_products(table, every=20)
    assert sorted(map(tuple, got.collect())) == sorted(_best(rows, 20, 5))


def test_few_products_are_looked_at_one_by_one(monkeypatch):
    """Also where all vectors are equally long, so that no length rules any of them out."""
    rng, looked_at, exact = np.random.default_rng(7), [], inner_product.exact_products
    vectors = rng.normal(size=(4000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    monkeypatch.setattr(inner_product, "exact_products", lambda a, b: looked_at.append(len(a)) or exact(a, b))
    ids, bar = np.arange(4000), np.full(40, -np.inf)
    query, near, scores = inner_product.scan(vectors[::100], ids[::100], vectors, ids, 5, bar)
    every = vectors[::100] @ vectors.T
    every[np.arange(40), ids[::100]] = -np.inf
    for i, row in enumerate(every):
        best = np.lexsort((ids, -row))[:5]
        assert sorted(zip(near[query == i], scores[query == i])) == sorted(zip(best, row[best]))
    assert sum(looked_at) < 40 * 4000 / 20


def test_a_product_beyond_a_long_is_an_error(spark):
    table = spark.createDataFrame([(0, [1e12, 0.0]), (1, [1e12, 1.0])], KINDS)
    with pytest.raises(Exception, match="do not fit 64 bits"):
        inner_product.top_inner_products(table).collect()


def test_rows_that_share_a_key_count_once(spark):
    rng = np.random.default_rng(4)
    rows = {i: rng.normal(size=4).tolist() for i in range(120)}
    twice = [*rows.items(), *[(i, v) for i, v in rows.items() if i % 3 == 0], *[(i, [9.0] * 4) for i in (0, 50, 77)]]
    table = spark.createDataFrame(twice, KINDS)
    got = inner_product.top_inner_products(table)
    assert sorted(map(tuple, got.collect())) == sorted(_best(rows, 50, 5))
    found = neighbours.nearest_neighbours(table, every=50).toPandas()
    assert found.groupby("query_id")["vec_id"].agg(["size", "nunique"]).to_numpy().tolist() == [[10, 10]] * 3
