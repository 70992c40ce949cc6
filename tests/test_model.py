"""Whole-model invariants: stepwise refreshes equal one refresh; the command line runs."""

import json

import feedrows
from relform.__main__ import main
from relform.plans.model import normalize, refresh
from relform.schema import TABLE_NAMES
from relform.sources.catalog import read_feed, state_paths
from relform.sources.snapshot import SnapshotStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stepwise_refresh_equals_one_refresh(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    feed = read_feed(spark, folder)
    once = SnapshotStore(spark, str(tmp_path / "once"))
    once.adopt(state_paths(folder))
    refresh(feed, once)
    steps = SnapshotStore(spark, str(tmp_path / "steps"))
    steps.adopt(state_paths(folder))
    # Small pieces, so that every step leaves some ranges as they are.
    refresh(feed, steps, files_per_step=4, rows_per_piece=50)
    # Only the state after the last file is published.
    assert len(steps.complete()) == len(once.complete()) == 2
    assert [e["status"] for e in steps.log()].count("step") == 2
    a, b = once.read(once.latest(), TABLE_NAMES), steps.read(steps.latest(), TABLE_NAMES)
    for name in TABLE_NAMES:
        assert rows(a[name]) == rows(b[name]), name


def test_a_repeated_refresh_changes_only_null_key_rows(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    feed = read_feed(spark, folder)
    store = SnapshotStore(spark, str(tmp_path / "model"))
    normalize(feed, store)
    first = store.read(store.latest(), TABLE_NAMES)
    before = {n: rows(first[n]) for n in TABLE_NAMES}
    # The same files again: refresh would skip them as applied, so apply them as new.
    again = SnapshotStore(spark, str(tmp_path / "again"))
    again.adopt({n: store.path(store.latest()["snapshot_id"], n) for n in TABLE_NAMES})
    refresh(feed, again)
    after = {n: rows(df) for n, df in again.read(again.latest(), TABLE_NAMES).items()}
    for n in ("users", "drivers", "stores", "items", "orders", "order_items"):
        assert after[n] == before[n], n
    # Dictionaries gain one NULL row per file holding a NULL; nothing else changes.
    for n in ("addresses", "categories"):
        assert set(before[n]) <= set(after[n])
        assert all(r[1] is None for r in set(after[n]) - set(before[n])), n
    grown = [r for r in after["deliveries"] if r not in before["deliveries"]]
    assert grown and all(r[2] is None or r[3] is None for r in grown)


def test_command_line_first_load_and_audit(spark, tmp_path, capsys):
    drops = feedrows.drop_files(str(tmp_path / "drops"), {"export_20260101_0000_z00.parquet": [{}, {"user_id": 2, "order_id": 2}]})
    assert main(["first-load", "--feed", drops, "--store", str(tmp_path / "model")]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["users"] == 2 and counts["orders"] == 2
    assert main(["audit", "--store", str(tmp_path / "model")]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["violations"] == {}
