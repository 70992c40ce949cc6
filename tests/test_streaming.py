"""Applying drop files as they arrive: same tables as one load, each file once."""

import pytest

import feedrows
from relform.plans import tables as t
from relform.plans.model import normalize, refresh
from relform.sources.feed import scan_feed
from relform.sources.snapshot import SnapshotStore

NAMES = [f"export_2026010{i}_0000_z00.parquet" for i in range(1, 6)]


def files(n):
    out = {}
    for i, name in enumerate(NAMES[:n]):
        out[name] = [
            {"user_id": 1, "user_phone": f"A{i}"},
            {"user_id": 2, "user_phone": "B", "order_id": 2, "address_text": f"Street {i % 2}"},
            {"user_id": 1, "user_phone": f"A{i}", "delivery_started_at": None, "delivered_at": None},
        ]
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refresh_applies_every_file_it_is_given(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "model"))
    row = lambda phone: [{"user_id": 1, "user_phone": phone}]
    phone = lambda: rows(store.read(store.latest())["users"])
    for name, number in ((NAMES[3], "first"), (NAMES[0], "late"), (NAMES[3], "again")):
        folder = str(tmp_path / number)
        feedrows.drop_files(folder, {name: row(number)})
        (refresh if store.latest() else normalize)(scan_feed(spark, folder), store)
        assert phone() == [(1, number)]


class FailingStore(SnapshotStore):
    """Fails while writing the second table of the second micro-batch."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.writes = 0

    def write(self, snapshot_id, name, df):
        self.writes += 1
        if self.writes == 1 + 2 + 2:  # seed (1 table) + first batch (2) + second table of the next
            raise RuntimeError("write failed")
        return super().write(snapshot_id, name, df)
