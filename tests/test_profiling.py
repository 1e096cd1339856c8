"""Name variants and column dependencies against their statements and brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from mercato.operators import profiling
from mercato.plans import profiling as plans
from tests.helpers import assert_same, duck_connection


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_reports_equal_their_statements(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck_connection(data_dir)
    assert_same(plans.name_spelling_variants(spark, data_dir), con, plans.NAME_SPELLING_VARIANTS_SQL)
    assert_same(plans.column_dependencies(spark, data_dir), con, plans.COLUMN_DEPENDENCIES_SQL)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_all_close_names_are_found(spark):
    """Made-up names: short ones, long ones that differ at the start, middle or end, and
    characters of more than one byte."""
    rng = random.Random(8)
    names = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))) for _ in range(60)}
    for size in (30, 48, 50, 52, 120):
        base = [rng.choice("abcdefgé漢 ") for _ in range(size)]
        for _ in range(12):
            name = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.choice([0, 1, size // 2, len(name) - 2, len(name) - 1])
                name[at:at + rng.randrange(2)] = rng.choice(["", "x", "é"])
            names.add("".join(name).strip())
    counted = [(kind, name, rng.randrange(1, 4)) for kind in ("customer", "product") for name in sorted(names) if name]
    found = profiling.spelling_variants(spark.createDataFrame(counted, "kind string, name string, lines long"))
    expected = set()
    for (kind, a, n), (other, b, m) in combinations(counted, 2):
        if kind == other and _distance(a, b) <= 2:
            (k, x), (j, y) = sorted([(-n, a), (-m, b)])
            expected.add((kind, x, y, _distance(a, b), -k, -j))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_dependencies_by_hand(spark):
    """``city`` fixes ``state`` but for one line in 40; ``day`` and ``city`` together fix
    ``price``, which neither does alone."""
    rows = [(f"c{i % 4}", "s1" if i == 0 else f"s{i % 4 // 2 * 2}", i // 4 % 5, i % 4 * 10 + i // 4 % 5 * (1 + i % 4)) for i in range(40)]
    lines = spark.createDataFrame(rows, "city string, state string, day int, price int")
    found = {(r.determinant, r.determined): (r.exceptions, str(r.error_pct)) for r in
             profiling.column_dependencies(lines, ["city", "state", "day", "price"]).collect()}
    assert found["city", "state"] == (1, "2.50") and found["city, day", "price"] == (0, "0.00")
    assert ("city", "price") not in found and ("day", "price") not in found and ("city, day", "state") not in found
    assert profiling.column_dependencies(lines.limit(0), ["city", "state"]).count() == 0


@pytest.mark.parametrize("most_rows", [3, 40, 10_000])
def test_dependencies_hold_whatever_values_are_frequent(spark, most_rows):
    """Against counting by hand: rare and frequent values, nulls, repeated lines, and groups
    that are cut where blocks of ``most_rows`` lines end. The values are made up."""
    rng = random.Random(5)
    rows = []
    for _ in range(900):
        a, b = min(int(rng.expovariate(0.1)), 60), rng.choice([None, None, "x", *"abcdefghij"])
        c = None if a == 3 else a // 4 if rng.random() < 0.97 else rng.randrange(9)
        rows.append((a, b, c, f"{a}{b}" if rng.random() < 0.98 else "odd", rng.randrange(400)))
    columns = ["a", "b", "c", "d", "e"]
    expected, single = {}, set()
    for size in (1, 2):
        for members in combinations(range(5), size):
            for column in set(range(5)) - set(members):
                held = {}
                for row in rows:
                    held.setdefault(tuple(row[m] for m in members), []).append(row[column])
                wrong = sum(len(v) - max(map(v.count, v)) for v in held.values())
                if 100 * wrong <= 5 * len(rows) and not any((m, column) in single for m in members):
                    expected[", ".join(columns[m] for m in members), columns[column]] = wrong
                    single |= {(members[0], column)} if size == 1 else set()
    lines = spark.createDataFrame(rows, "a int, b string, c int, d string, e int").repartition(3)
    found = profiling.column_dependencies(lines, columns, most_rows=most_rows).collect()
    assert {(r.determinant, r.determined): r.exceptions for r in found} == expected and len(found) == len(expected) > 4
