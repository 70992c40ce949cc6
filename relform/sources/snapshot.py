"""Publishing a set of tables as one snapshot, all or nothing.

A snapshot store is a folder with one subfolder per snapshot and an append-only log.
A run first logs that it started, writes every table of its snapshot into a folder
no earlier run used, and only then appends a ``complete`` entry with the row counts
read back.  Readers take the latest complete snapshot, so they never see a half
written one, and a failed run leaves the previous snapshot as it was.  A run that
stopped is recognised by a ``started`` entry without an ending; it is marked
abandoned and its files are never read.

A table may consist of pieces: folders that each hold the rows of one range of a key.  A
new snapshot can then write only the pieces that change and name the others where they are.
A long run can log its progress as steps, which only the run itself reads when it goes on.

Everything goes through Spark's readers and writers, so the store works on any
filesystem the cluster uses.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.sources.work import COMPRESSION, staging_under

LOG_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("at", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("counts", T.StringType()),
        T.StructField("paths", T.StringType()),
    ]
)

STARTED, COMPLETE, ABANDONED, REJECTED = "started", "complete", "abandoned", "rejected"
STEP = "step"
"""Written whole, but only a part of a run: readers do not see it."""

_RANGE = "range"
_NO_KEY = -1 << 62
"""The range of rows whose key is NULL."""


@dataclass(frozen=True)
class Piece:
    """A folder with some rows of a table: those of one range of the key, or of any."""

    path: str
    rows: int
    range: int | None = None
    last_id: int | None = None


@dataclass(frozen=True)
class Layout:
    """Where a table's rows are.  A row belongs to range ``key div width``; without a width
    the pieces hold rows of any range."""

    pieces: tuple[Piece, ...]
    width: int | None = None

    @property
    def rows(self) -> int:
        return sum(p.rows for p in self.pieces)

    @property
    def last_id(self) -> int | None:
        """The largest id of all pieces, or None if some piece does not know its own."""
        known = [p.last_id for p in self.pieces]
        return None if None in known else max(known, default=0)


@dataclass
class Rewrite:
    """New contents for some pieces of a table, while the pieces ``kept`` stay where they are.

    ``id_column`` is the column whose largest value is kept with each piece, ``key`` the one that
    ranges of ``width`` are made of.  If the rows are ``clustered``, so that each task holds few
    ranges, they are written without a shuffle.  Writing fills in ``written``: the new pieces as
    read back.
    """

    rows: DataFrame
    id_column: str
    kept: Sequence[Piece] = ()
    key: str | None = None
    width: int | None = None
    clustered: bool = False
    written: DataFrame | None = field(default=None, init=False)


class SnapshotStore:
    """Snapshots of named tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        # Entries read once from storage plus those this process appended since; a
        # store has one writing job at a time.
        self._entries: list[dict] | None = None
        self._layouts: dict[str, dict[str, Layout]] = {}

    # -- log ---------------------------------------------------------------
    def _append(
        self,
        snapshot_id: str,
        status: str,
        tag: str = "",
        counts: Mapping[str, int] | None = None,
        paths: Mapping[str, str | dict] | None = None,
    ) -> None:
        at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        row = (
            snapshot_id,
            status,
            at,
            tag,
            json.dumps(dict(counts or {}), sort_keys=True),
            json.dumps(dict(paths or {}), sort_keys=True),
        )
        entries = self.log()
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        entries.append(dict(zip(LOG_SCHEMA.fieldNames(), row)))

    def log(self, reload: bool = False) -> list[dict]:
        """All log entries in the order they were written."""
        if self._entries is None or reload:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
            except AnalysisException as e:
                # Only a store that has never logged anything has no log; any other
                # failure must not be mistaken for an empty store.
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._entries = sorted((r.asDict() for r in rows), key=lambda r: (r["at"], r["status"] != STARTED))
        return self._entries

    def _status(self) -> dict[str, dict]:
        state: dict[str, dict] = {}
        for r in self.log():
            entry = state.setdefault(r["snapshot_id"], {"started": r["at"]})
            entry["status"] = r["status"]
            entry["tag"] = r["tag"] or entry.get("tag", "")
            if r["status"] in (COMPLETE, STEP):
                entry["counts"] = json.loads(r["counts"] or "{}")
                entry["paths"] = json.loads(r.get("paths") or "{}")
                entry["at"] = r["at"]
        return state

    def complete(self) -> list[dict]:
        """Complete snapshots, oldest first, each with its id, tag and counts."""
        done = [dict(v, snapshot_id=k) for k, v in self._status().items() if v["status"] == COMPLETE]
        return sorted(done, key=lambda v: v["at"])

    def latest(self) -> dict | None:
        done = self.complete()
        return done[-1] if done else None

    def latest_step(self) -> dict | None:
        """The last step of a run that has not published its result yet."""
        done = [dict(v, snapshot_id=k) for k, v in self._status().items() if v["status"] in (COMPLETE, STEP)]
        last = max(done, key=lambda v: v["at"], default=None)
        return last if last and last["status"] == STEP else None

    def incomplete(self) -> list[str]:
        """Snapshots that started and neither completed nor were given up."""
        return [k for k, v in self._status().items() if v["status"] == STARTED]

    def abandon_incomplete(self) -> list[str]:
        """Mark every stopped run as abandoned, so its partial files are never read."""
        stopped = self.incomplete()
        for s in stopped:
            self._append(s, ABANDONED)
        return stopped

    # -- tables ------------------------------------------------------------
    def path(self, snapshot_id: str, name: str) -> str:
        return f"{self.root}/{snapshot_id}/{name}"

    def read(self, snapshot: dict | str, names=None) -> dict[str, DataFrame]:
        sid = snapshot if isinstance(snapshot, str) else snapshot["snapshot_id"]
        entry = self._status()[sid]
        if names is None:
            names = list(entry.get("counts", {}))
        return {n: self.read_pieces(self.layout(dict(entry, snapshot_id=sid), n).pieces) for n in names}

    def layout(self, snapshot: dict, name: str) -> Layout:
        """The pieces of a table as a complete snapshot names them."""
        stored = (snapshot.get("paths") or {}).get(name) or self.path(snapshot["snapshot_id"], name)
        if isinstance(stored, str):
            return Layout((Piece(stored, snapshot.get("counts", {}).get(name, 0)),))
        return Layout(tuple(Piece(*p) for p in stored["pieces"]), stored["width"])

    def read_pieces(self, pieces: Sequence[Piece]) -> DataFrame:
        return self.spark.read.parquet(*(p.path for p in pieces))

    def adopt(self, paths: Mapping[str, str], tag: str = "") -> dict[str, int]:
        """Commit a snapshot made of existing Parquet tables, by reference.

        Nothing is copied and the store never writes to those paths; later snapshots
        are written below the store as usual.
        """
        sid = self.begin(tag)
        counts = {n: self.spark.read.parquet(p).count() for n, p in paths.items()}
        self._append(sid, COMPLETE, tag, counts, paths)
        return counts

    def begin(self, tag: str = "") -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        sid = f"s{stamp}-{uuid.uuid4().hex[:8]}"
        self._append(sid, STARTED, tag)
        return sid

    def write(self, snapshot_id: str, name: str, df: DataFrame | Rewrite | Layout) -> DataFrame:
        """Write one table of an open snapshot and return it as read back.

        A layout of an earlier snapshot is taken over by reference.
        """
        path = self.path(snapshot_id, name)
        if isinstance(df, Layout):
            self._layouts.setdefault(snapshot_id, {})[name] = df
            return self.read_pieces(df.pieces)
        if isinstance(df, Rewrite):
            pieces = self._write_pieces(path, df)
            self._layouts.setdefault(snapshot_id, {})[name] = Layout((*df.kept, *pieces), df.width)
            df.written = self.read_pieces(pieces)
            return self.read_pieces([*df.kept, *pieces])
        df.write.option("compression", COMPRESSION).mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _write_pieces(self, path: str, new: Rewrite) -> list[Piece]:
        size = [F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(new.id_column), F.lit(0)).alias("last_id")]
        if new.width is not None:
            ranged = new.rows.withColumn(_RANGE, F.expr(f"coalesce({new.key} div {new.width}L, {_NO_KEY}L)"))
            if not new.clustered:
                # Adaptive execution gives a large range several files and small ranges one task.
                ranged = ranged.hint("rebalance", _RANGE)
            ranged.write.option("compression", COMPRESSION).mode("errorifexists").partitionBy(_RANGE).parquet(path)
            found = self.spark.read.schema(ranged.schema).parquet(path).groupBy(_RANGE).agg(*size).collect()
            if found:
                return [Piece(f"{path}/{_RANGE}={r[_RANGE]}", r["rows"], r[_RANGE], r["last_id"]) for r in found]
            path = f"{path}/none"
        new.rows.write.option("compression", COMPRESSION).mode("errorifexists").parquet(path)
        found = self.spark.read.parquet(path).agg(*size).first()
        return [Piece(path, found["rows"], None, found["last_id"])]

    def commit(
        self, snapshot_id: str, names, tag: str = "", counts: Mapping[str, int] | None = None, status: str = COMPLETE
    ) -> dict[str, int]:
        """Mark a snapshot complete with its row counts (counted here if not given)."""
        layouts = self._layouts.pop(snapshot_id, {})
        counts = {**(counts or {}), **{n: layout.rows for n, layout in layouts.items()}}
        counts = {n: int(counts[n] if n in counts else self.spark.read.parquet(self.path(snapshot_id, n)).count()) for n in names}
        paths = {n: {"width": layout.width, "pieces": [astuple(p) for p in layout.pieces]} for n, layout in layouts.items()}
        self._append(snapshot_id, status, tag, counts, paths)
        return counts

    def reject(self, snapshot_id: str, tag: str = "") -> None:
        self._append(snapshot_id, REJECTED, tag)

    def discard(self, snapshot_id: str) -> None:
        """Remove the folder of a snapshot that this store object began and will not complete."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{snapshot_id}")
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def publish(
        self,
        tables: Mapping[str, DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]],
        audit: Callable[[Mapping[str, DataFrame]], Mapping[str, int] | None] | None = None,
        tag: str = "",
        depends: Mapping[str, Sequence[str]] | None = None,
        parallel: int = 8,
        status: str = COMPLETE,
    ) -> dict[str, int]:
        """Write ``tables`` as one new snapshot and commit it.

        A value may be a function of the tables written so far, so that children are
        built from their parents as read back; ``depends`` names the parents each
        table is built from.  Tables whose parents are written go out together, up
        to ``parallel`` concurrent Spark jobs.  ``audit`` runs on the written tables,
        raises to stop the commit and may return the row counts it computed.  On any
        failure the snapshot is rejected, its files are removed and the previous one
        stays the latest.
        """
        sid = self.begin(tag)
        try:
            written = self.stage(sid, tables, depends, parallel)
            counts = audit(written) if audit is not None else None
        except Exception:
            # A stopped process records nothing; only failures are logged as rejected.
            self.reject(sid, tag)
            self.discard(sid)
            raise
        return self.commit(sid, list(tables), tag, counts, status)

    def stage(
        self,
        snapshot_id: str,
        tables: Mapping[str, DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]],
        depends: Mapping[str, Sequence[str]] | None = None,
        parallel: int = 8,
    ) -> dict[str, DataFrame]:
        """Write the tables of an open snapshot, parents first, and return them as read
        back.  Nothing is visible to readers until the snapshot is committed."""
        written: dict[str, DataFrame] = {}

        def one(name: str) -> DataFrame:
            table = tables[name]
            # Intermediate tables of this snapshot stay in its folder, under a name
            # readers skip.
            with staging_under(f"{self.root}/{snapshot_id}/_stage"):
                df = table(written) if callable(table) else table
                return self.write(snapshot_id, name, df)

        for layer in _layers(list(tables), depends or {}):
            if parallel > 1 and len(layer) > 1:
                with ThreadPoolExecutor(max_workers=min(parallel, len(layer))) as pool:
                    done = dict(zip(layer, pool.map(one, layer)))
            else:
                done = {name: one(name) for name in layer}
            written.update(done)
        return {name: written[name] for name in tables}


def _layers(names: list[str], depends: Mapping[str, Sequence[str]]) -> list[list[str]]:
    """Names grouped so that every name comes after the names it depends on."""
    placed: set[str] = set()
    layers = []
    pending = list(names)
    while pending:
        ready = [n for n in pending if all(d in placed or d not in names for d in depends.get(n, ()))]
        if not ready:
            raise ValueError(f"circular dependencies among {pending}")
        layers.append(ready)
        placed.update(ready)
        pending = [n for n in pending if n not in placed]
    return layers
