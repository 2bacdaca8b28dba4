"""Property tests: the DataFrame operators against brute-force Python models
on random small inputs with NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.cleaning import latest_per_key
from tidemark.operators.incremental import dedupe_batch, incremental_scan, merge_upsert

SCHEMA = "k long, t timestamp, a string, b long"
BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

keys = st.one_of(st.none(), st.integers(0, 4))
times = st.one_of(st.none(), st.integers(0, 5).map(lambda h: BASE + dt.timedelta(hours=h)))
texts = st.one_of(st.none(), st.sampled_from(["", "a", "b", "B", "ä", " a"]))
nums = st.one_of(st.none(), st.integers(-2, 2))
rows = st.lists(st.tuples(keys, times, texts, nums), max_size=14)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _order(row):
    """Sort key: time, then a, then b; NULL lowest, strings by UTF-8 bytes."""
    def part(v):
        if v is None:
            return (0,)
        return (1, v.encode() if isinstance(v, str) else v)

    return (part(row[1]), part(row[2]), part(row[3]))


def _newest(rs):
    return max(rs, key=_order)


def _naive(t):
    if t is None or t.tzinfo is None:
        return t
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _norm(rs):
    return sorted(((r[0], _naive(r[1]), r[2], r[3]) for r in rs), key=repr)


@SETTINGS
@given(rows)
def test_latest_per_key_groups_null_keys(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = _norm(tuple(r) for r in latest_per_key(df, "k", "t").collect())
    groups = {}
    for r in data:
        groups.setdefault(r[0], []).append(r)
    exp = _norm(_newest(g) for g in groups.values())
    assert got == exp


@SETTINGS
@given(rows)
def test_dedupe_batch_keeps_every_null_key_row(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = _norm(tuple(r) for r in dedupe_batch(df, "k", "t").collect())
    groups = {}
    for r in data:
        if r[0] is not None:
            groups.setdefault(r[0], []).append(r)
    exp = _norm([_newest(g) for g in groups.values()] + [r for r in data if r[0] is None])
    assert got == exp


@SETTINGS
@given(rows, rows)
def test_merge_upsert_replaces_inserts_and_keeps(spark, target_rows, change_rows):
    target = dedupe_batch(spark.createDataFrame(target_rows, SCHEMA), "k", "t")
    changes = dedupe_batch(spark.createDataFrame(change_rows, SCHEMA), "k", "t")
    t_rows = [tuple(r) for r in target.collect()]
    c_rows = [tuple(r) for r in changes.collect()]
    changed = {r[0] for r in c_rows if r[0] is not None}
    exp = _norm([r for r in t_rows if r[0] is None or r[0] not in changed] + c_rows)
    got = _norm(tuple(r) for r in merge_upsert(target, changes, "k").collect())
    assert got == exp


@SETTINGS
@given(rows, st.integers(0, 6))
def test_scan_is_strict_and_skips_null_times(spark, data, hours):
    mark = BASE + dt.timedelta(hours=hours) - dt.timedelta(microseconds=1 if hours % 2 else 0)
    df = spark.createDataFrame(data, SCHEMA)
    got = _norm(tuple(r) for r in incremental_scan(df, "t", mark).collect())
    exp = _norm(r for r in data if r[1] is not None and r[1] > mark)
    assert got == exp


@SETTINGS
@given(rows)
def test_replayed_batch_changes_nothing(spark, data):
    batch = dedupe_batch(spark.createDataFrame(data, SCHEMA), "k", "t")
    once = merge_upsert(batch, batch, "k")
    keyed = [tuple(r) for r in batch.collect() if r[0] is not None]
    got = [tuple(r) for r in once.collect() if r[0] is not None]
    assert _norm(got) == _norm(keyed)


@SETTINGS
@given(rows, rows)
def test_snapshot_diff_counts_each_kind(spark, old_rows, new_rows):
    from tidemark.operators.incremental import snapshot_diff

    old = dedupe_batch(spark.createDataFrame(old_rows, SCHEMA), "k", "t")
    new = dedupe_batch(spark.createDataFrame(new_rows, SCHEMA), "k", "t")
    o = {r[0]: tuple(r) for r in old.collect() if r[0] is not None}
    n = {r[0]: tuple(r) for r in new.collect() if r[0] is not None}
    exp = {}
    for k in set(o) | set(n):
        kind = "added" if k not in o else "removed" if k not in n else "unchanged" if o[k] == n[k] else "replaced"
        exp[kind] = exp.get(kind, 0) + 1
    on = sorted((tuple(r) for r in old.collect() if r[0] is None), key=repr)
    nn = sorted((tuple(r) for r in new.collect() if r[0] is None), key=repr)
    remaining = list(on)
    for r in nn:
        if r in remaining:
            remaining.remove(r)
            exp["unchanged"] = exp.get("unchanged", 0) + 1
        else:
            exp["added"] = exp.get("added", 0) + 1
    if remaining:
        exp["removed"] = exp.get("removed", 0) + len(remaining)
    got = {r["change"]: r["rows"] for r in snapshot_diff(old, new, "k").collect()}
    assert got == exp
