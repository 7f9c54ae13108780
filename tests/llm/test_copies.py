"""Exact and near duplicates against brute force on small made-up texts."""

import duckdb
import numpy as np
import pytest

from trendlens.llm import exact_dedup, simhash
from trendlens.llm.components import components

SCHEMA = "doc_id bigint, text string, node string, fingerprint int"   # the last two only clash by name


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)


ODD = [(1, "a b c"), (2, "abc"), (3, " a  b\tc\n"), (4, None), (5, ""), (6, " \n"), (7, "é"), (7, "é"), (None, "abc"),
       (8, "abc "), (9, "word " * 30_000), (10, "word " * 30_000)]


@pytest.mark.parametrize("rows", [ODD, [], [(i, "same") for i in range(300)] + [(300 + i, str(i)) for i in range(50)]])
def test_exact_duplicates_match_sql(spark, rows):
    got = exact_dedup.exact_duplicates(table(spark, rows)).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    if rows:
        con.executemany("INSERT INTO documents VALUES (?, ?)", [list(r) for r in rows])
    want = con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)


def test_one_of_identical_rows_stays(spark):
    kept = exact_dedup.exact_duplicates(table(spark, [(7, "é")] * 5)).where("kept").collect()
    assert len(kept) == 1 and kept[0]["group_size"] == 5


def test_groups_are_all_that_close_pairs_join(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40)
    prints = {int(b) ^ sum(1 << int(i) for i in rng.choice(63, rng.integers(0, 7), replace=False))
              for b in base for _ in range(12)} | {0, -1, -(1 << 63)}
    nodes = list(enumerate(sorted(prints)))
    rows = spark.createDataFrame(nodes, "node bigint, fingerprint bigint")
    close = {(i, j) for i, a in nodes for j, b in nodes if i < j and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    got = {tuple(r) for r in simhash.links(rows.withColumn("group", rows.node)).collect()}
    assert len(close) > 100 and got == close
    want = dict(zip(range(len(nodes)), range(len(nodes))))
    for _ in nodes:
        for i, j in close:
            want[i] = want[j] = min(want[i], want[j])
    assert {r["node"]: r["group"] for r in simhash.groups_of(rows).collect()} == want


def test_links_grow_with_the_prints_and_not_with_their_pairs(spark):
    """600 prints, each two bits or fewer from one of them: all of 180,000 pairs are close."""
    prints = sorted({sum(1 << b for b in {i, j}) for i in range(36) for j in range(i, 36)})[:600]
    rows = spark.createDataFrame(list(enumerate(prints)), "node bigint, fingerprint bigint")
    assert simhash.hub_links(rows).count() <= 20 * len(prints)
    assert simhash.groups_of(rows).where("group <> 0").count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, i) for i in range(100, 140)] + [(3, 4), (4, 3), (7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**{i: 20 for i in range(20, 61)}, 5: 5, **{i: 5 for i in range(100, 140)}, 3: 3, 4: 3}


def test_fingerprint_by_hand():
    import xxhash

    text = "The quick\tbrown fox jumps over the lazy dog the quick brown fox".encode()
    words = text.decode().lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest("one two", 42)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(i, "same words in every one of these texts") for i in (4, 9, 2)] + [(6, None), (5, ""), (None, "x y")]
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert got == {(4, 2), (9, 2), (2, 2), (6, 5), (5, 5), (None, None)}
    assert simhash.near_duplicates(table(spark, [])).collect() == []
