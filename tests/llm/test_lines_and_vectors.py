"""Common lines, hard negatives and whitening against plain versions of the same."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm import lines, negatives, queries, whitening
from churnlab.llm.covertree import CoverTree, Queries
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

WHITE = " \t\n\x0b\f\r"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_common_lines_match_duckdb(spark, data_root, odd_dir, folder):
    tables = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    want = rows_of_duck(duck(tables), queries.DOCUMENTS_WITHOUT_COMMON_LINES_SQL)
    assert any(row[2] for row in want)
    assert_same_rows(rows_of_spark(queries.documents_without_common_lines(spark, tables)), want)


def test_common_lines_of_odd_documents(spark):
    pick = random.Random(3)
    pool = ["A line that many documents share", "É line with other letters than those", "exactly twenty chars", "one less than twenty", "short", "", "   "]
    texts = {i: "\n".join(pick.choice((str.upper, str, "\t{}  ".format))(pick.choice(pool)) for _ in range(pick.choice((1, 5, 40)))) for i in range(40)}
    texts |= {50: None, 51: "", 52: "\n\n", 53: "\n".join(f"{pool[0]}\nline {i}" for i in range(20_000)), 54: pool[0]}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    common = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    rows = [(i, text, "mark", 7) for i, text in texts.items()]
    got = {r.doc_id: r for r in lines.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string, mark string, dropped int")).collect()}
    assert got.keys() == texts.keys() and common
    for i, text in texts.items():
        every = (text or "").split("\n")
        left = [line for line in every if common.get(key(line), i) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(left), len(every), len(every) - len(left)), i


def test_common_lines_of_repeated_and_nameless_rows(spark):
    shared = "this line stands in several documents"
    rows = [(1, f"a\n{shared}"), (1, f"a\n{shared}"), (1, f"{shared}\nb\nc"), (2, shared), (None, f"x\n{shared}")]
    got = lines.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [("1", "a"), ("1", "a"), ("1", "b\nc"), ("2", shared), ("None", "x")]
    nameless = lines.without_common_lines(spark.createDataFrame([(None, shared)] * 3, "doc_id long, text string")).collect()
    assert [r.text for r in nameless] == [shared] * 3


def clustered(seed: int, count: int, width: int = 12) -> np.ndarray:
    """Whole-number vectors, most of them in tight groups, some alone, some equal."""
    numbers = np.random.default_rng(seed)
    centres = numbers.integers(-200, 200, (9, width))
    rows = centres[numbers.integers(0, 9, count)] + numbers.integers(-3, 4, (count, width))
    rows[: count // 8] = numbers.integers(-200, 200, (count // 8, width))
    rows[-count // 8 :] = rows[-1]
    return rows.astype(float)


@pytest.mark.parametrize("same_label", [True, False])
def test_cover_tree_finds_what_a_scan_finds(same_label):
    rows, pick = clustered(1, 3000), np.random.default_rng(2)
    ids, labels = pick.permutation(3000), pick.integers(0, 3, 3000)
    tree = CoverTree(rows, ids, labels)
    assert tree.root.children and any(child.children or len(child.rows) for child in tree.root.children)
    anchor = np.repeat(np.arange(40), 2)
    high = np.tile([np.inf, 90_000.0], 40)
    low = np.tile([-np.inf, 20_000.0], 40)
    asked = Queries(rows[:40], anchor, ids[anchor], labels[anchor], low, high)
    query, found, scores = tree.best(asked, 5, same_label)
    for q in range(80):
        products = rows @ rows[anchor[q]]
        fits = (products >= low[q]) & (products <= high[q]) & ((labels == labels[anchor[q]]) == same_label)
        fits &= ids != ids[anchor[q]]
        want = sorted(zip(-products[fits], ids[fits]))[:5]
        assert list(zip(-scores[query == q], found[query == q])) == want


def test_hard_negatives_match_a_scan(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SMALLEST", 150)
    rows = clustered(4, 900)
    table = [(i, i % 4, [int(x) for x in row], "x", 1) for i, row in enumerate(rows)]
    odd = [(2000, 1, None, "x", 1), (2001, 1, [1, None], "x", 1), (2002, None, [1, 2], "x", 1), (None, 1, [1, 2], "x", 1), (2003, 1, [5, -5], "x", 1), (2004, 2, [], "x", 1), table[7]]
    frame = spark.createDataFrame(table + odd, "id long, label int, vector array<long>, block string, windows int")
    got = negatives.hard_negatives(frame, F.col("id") % 20 == 0).collect()
    sound = {i: (label, np.array(v + [0] * (12 - len(v)))) for i, label, v, *_ in table + odd[4:6]}
    want = []
    for a in (i for i in sound if i % 20 == 0):
        label, vector = sound[a]
        scored = sorted((-int(v @ vector), i, other == label) for i, (other, v) in sound.items() if i != a)
        for p, positive, _ in [x for x in scored if x[2]][:5]:
            window = [x for x in scored if not x[2] and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
            want += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(window, 1)]
    assert len(want) > 100 and sorted(map(tuple, got)) == sorted(want)


def test_whitening_matches_a_local_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 64)
    numbers = np.random.default_rng(5)
    data = 1_000_000 + (numbers.normal(size=(500, 6)) @ numbers.normal(size=(6, 6)) * 100).astype(int)
    data[:, 5] = 7  # a component without variance
    table = [(int(i), [int(x) for x in row], "x") for i, row in enumerate(data)]
    odd = [(900, None, "x"), (901, [1, None], "x")]
    got = whitening.whiten(spark.createDataFrame(table + odd, "id long, vector array<long>, off string").repartition(5)).collect()
    n, sums = len(data), data.sum(0)
    off = (n * data - sums) / n
    variances, directions = np.linalg.eigh(off.T @ off / n)
    want = off @ (directions[:, :0:-1] / np.sqrt(variances[:0:-1]))
    result = np.zeros((n, 5))
    for r in got:
        result[r.id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int(((n * data[r.id] - sums) ** 2).sum())) and r.identity_error < 1e-9
        assert abs(r.explained - variances[-r.component] / variances.sum()) < 1e-9
    assert len(got) == 5 * n and np.abs(result * np.sign((result * want).sum(0)) - want).max() < 1e-6


def test_tables_without_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, 1, None)], "id long, label int, vector array<double>")
    equal = spark.createDataFrame([(i, 1, [1.5, 2.0]) for i in range(5)], vectors.schema)
    for rows in (vectors, vectors.limit(0), equal):
        assert whitening.whiten(rows).collect() == []
        assert negatives.hard_negatives(rows, F.lit(True)).collect() == []
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert lines.without_common_lines(documents).collect() == []
