"""The whole model: build or refresh the nine tables, audit all 23 constraints,
publish them as one snapshot.

* :func:`normalize` builds the nine tables from a feed on an empty target;
* :func:`refresh` applies a feed to the latest published snapshot: inserts and
  updates only, no deletes, existing ids unchanged.  It can apply the feed a few
  files at a time and resumes after the last file done when it is started again after
  a stop; only the result of the whole feed is published.

A refresh writes what it changes: dictionaries grow by a folder of new entries, and large
tables are split by ranges of their key, of which only those the feed touches are written
and audited.  Since a refresh never deletes, no other row can lose what it refers to.

Tables are built parents first; every child is built from its parents as written,
which also cuts the lineage of the plans that follow.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.constraints import (
    ConstraintViolation,
    count_foreign_keys,
    count_primary_keys,
    count_unique,
)
from relform.functions.frames import conform
from relform.plans import tables as t
from relform.schema import BATCH, MODEL, SOURCE_FILE, TABLE_NAMES, TABLES
from relform.sources.snapshot import COMPLETE, STEP, Layout, Rewrite, SnapshotStore

Plan = dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]]


def model_plan(
    feed: DataFrame,
    state: Mapping[str, DataFrame] | None = None,
    *,
    nulls_distinct: bool = True,
    truncate_money: bool = True,
    last_ids: Mapping[str, int | None] | None = None,
    only_new: Collection[str] = (),
) -> Plan:
    """How each table is built, parents before children.

    Each entry maps a table name to a function of the tables built before it.
    ``state`` holds the current tables (empty on a first load), or those parts of them that
    hold the feed's keys; then ``last_ids`` gives the largest ids of the whole tables.
    Dictionaries named in ``only_new`` give just their new rows.
    """
    k, last = dict(state or {}), dict(last_ids or {})
    return {
        "users": lambda b: t.users_table(feed, k.get("users")),
        "drivers": lambda b: t.drivers_table(feed, k.get("drivers")),
        "addresses": lambda b: t.addresses_table(feed, k.get("addresses"), "addresses" in only_new),
        "categories": lambda b: t.categories_table(feed, k.get("categories"), "categories" in only_new),
        "stores": lambda b: t.stores_table(feed, b["addresses"], k.get("stores")),
        "items": lambda b: t.items_table(feed, b["categories"], k.get("items")),
        "orders": lambda b: t.orders_table(feed, b["addresses"], k.get("orders")),
        "order_items": lambda b: t.order_items_table(feed, k.get("order_items"), truncate_money, last.get("order_items")),
        "deliveries": lambda b: t.deliveries_table(feed, k.get("deliveries"), nulls_distinct, last.get("deliveries")),
    }


def constraint_checks(
    tables: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None
) -> list[DataFrame]:
    """Frames of constraint_name and violations that together cover the model's constraints.

    Names are ``table.column`` or ``table.col1,col2``.  9 primary keys (NULL or
    repeated), 4 unique keys (rows with a NULL part exempt), 10 foreign keys (NULL
    references exempt).  Constraints of tables absent from ``tables`` are skipped.
    ``parents`` holds tables (or just their keys) that are referred to but not checked, or
    whole tables of which ``tables`` holds only the rows to check.
    """
    known = {**tables, **(parents or {})}
    present = [table for table in MODEL if table.name in tables]
    checks = [count_primary_keys({f"{t.name}.{t.primary_key}": (tables[t.name], t.primary_key) for t in present})]
    for table in present:
        if table.name in ("addresses", "categories"):
            for col in table.unique:
                checks.append(count_unique(tables[table.name], [col], f"{table.name}.{col}"))
        elif table.unique:
            checks.append(count_unique(tables[table.name], table.unique, f"{table.name}.{','.join(table.unique)}"))
    references = [(t.name, fk) for t in present for fk in t.references if fk.parent in known]
    if references:
        checks.append(count_foreign_keys(
            {f"{name}.{fk.column}": (tables[name], fk.column, fk.parent) for name, fk in references},
            {fk.parent: (known[fk.parent], fk.parent_key) for _, fk in references},
        ))
    return checks


DEPENDS = {"stores": ("addresses",), "items": ("categories",), "orders": ("addresses",)}
"""Tables each load is built from; the others only need the feed and their state."""

AUDIT_JOBS = 8
"""Constraint checks run as this many concurrent Spark jobs."""


def check_all(
    tables: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None
) -> tuple[list[tuple[str, int]], dict[str, int]]:
    """Violated constraints as (name, violations) and the row count of each table.

    All primary keys are one aggregation over the written tables and all references one
    anti join; they and the unique keys run concurrently.
    """
    checks = constraint_checks(tables, parents)
    with ThreadPoolExecutor(max_workers=AUDIT_JOBS) as pool:
        found = [row for rows in pool.map(DataFrame.collect, checks) for row in rows]
    # Primary-key checks also count their table's rows in the same aggregation.
    keyed = {f"{t.name}.{t.primary_key}": t.name for t in MODEL if t.name in tables}
    counts = dict.fromkeys(tables, 0)
    counts |= {keyed[r["constraint_name"]]: int(r["rows"]) for r in found if r["constraint_name"] in keyed}
    return [(r["constraint_name"], int(r["violations"])) for r in found if r["violations"]], counts


def audit(tables: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None) -> dict[str, int]:
    """Fail when any of the model's constraints is violated; else return row counts."""
    broken, counts = check_all(tables, parents)
    _fail_if_broken(broken)
    return counts


def _fail_if_broken(broken: Sequence[tuple[str, int]]) -> None:
    if broken:
        shown = "; ".join(f"{name}: {n}" for name, n in broken)
        raise ConstraintViolation(f"model constraint audit failed: {shown}")


def counts_frame(spark: SparkSession, counts: Mapping[str, int], names=TABLE_NAMES) -> DataFrame:
    rows = [(n, int(counts[n])) for n in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def normalize(
    feed: DataFrame,
    store: SnapshotStore,
    *,
    nulls_distinct: bool = True,
    truncate_money: bool = True,
    extra: Mapping[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Build the nine tables from ``feed`` on an empty target and publish them as one
    snapshot, or nothing if a load or any constraint fails.  ``extra`` tables are
    published with them."""
    plan = model_plan(feed, nulls_distinct=nulls_distinct, truncate_money=truncate_money)

    def check(written: Mapping[str, DataFrame]) -> dict[str, int]:
        return audit({name: written[name] for name in plan})

    return store.publish({**plan, **(extra or {})}, audit=check, depends=DEPENDS)


def seed(store: SnapshotStore, state: Mapping[str, DataFrame], names=TABLE_NAMES) -> dict[str, int]:
    """Publish an existing model (or the tables ``names`` of it) as a first snapshot."""
    ordered = {name: state[name].select(*TABLES[name].columns) for name in names}
    return store.publish(ordered)


SPLIT_BY = {
    "users": "user_id",
    "drivers": "driver_id",
    "stores": "store_id",
    "items": "item_id",
    "orders": "order_id",
    "order_items": "order_id",
    "deliveries": "order_id",
}
"""The column by whose ranges a large table is split; a feed row changes rows of its own ids only."""

CLUSTERED = ("orders", "order_items", "deliveries")
"""Tables whose loads give rows clustered by that column."""

DICTIONARIES = ("addresses", "categories")

ROWS_PER_PIECE = 2_000_000
"""About as many rows a range holds; smaller tables are written whole."""

MOST_APPENDED = 50
"""Folders a dictionary may consist of before it is written as one again."""

REPLACEMENT = "order_items.item_replaced_id"
OPEN_REFERENCES = "open_references"
"""Order lines whose replacement item no drop file has brought yet, stored with a snapshot."""


RENAMINGS = "address_renamings"
"""Texts replaced in all addresses, in the order they were agreed; stored with every snapshot since."""

WITHDRAWN = "withdrawn_files"
"""Names of drop files taken back out of the model, which no refresh applies again."""


def with_renamed_addresses(feed: DataFrame, renamings: DataFrame) -> DataFrame:
    """``feed`` with each ``old_text`` in its addresses replaced by the ``new_text``, by ascending
    ``position``.  The renamings are a short list made by hand."""
    cells = {c: F.col(c) for c in ("address_text", "store_address")}
    for rule in renamings.orderBy("position").collect():
        cells = {c: F.replace(text, F.lit(rule["old_text"]), F.lit(rule["new_text"])) for c, text in cells.items()}
    return feed.withColumns(cells)


def _split(store: SnapshotStore, layout: Layout, key: str, rows_per_piece: int) -> Layout:
    """The layout with a range width, chosen once a table outgrows a piece."""
    if layout.width is not None or layout.rows <= rows_per_piece:
        return layout
    low, high = store.read_pieces(layout.pieces).agg(F.min(key), F.max(key)).first()
    return Layout(layout.pieces, max(1, (high - low + 1) * rows_per_piece // layout.rows) if high is not None else None)


def touched_ranges(feed: DataFrame, widths: Mapping[str, int]) -> dict[str, set[int]]:
    """Per table, the ranges of its key that hold ids of the feed; one row a range reaches the driver."""
    if not widths:
        return {}
    cells = [
        F.struct(F.lit(name).alias("name"), F.expr(f"{SPLIT_BY[name]} div {width}L").alias("range"))
        for name, width in widths.items()
    ]
    found: dict[str, set[int]] = {name: set() for name in widths}
    for row in feed.select(F.inline(F.array(*cells))).distinct().collect():
        found[row["name"]].add(row["range"])
    return found


def open_references(lines: DataFrame, items: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``order_item_id`` and ``item_replaced_id`` of the lines whose replacement is not an item.

    ``earlier`` holds references left open before; those of ``lines`` are judged anew.
    """
    named = lines.select("order_item_id", "item_replaced_id")
    if earlier is not None:
        named = named.unionByName(earlier.select(named.columns).join(lines.select("order_item_id"), "order_item_id", "left_anti"))
    named = named.where(F.col("item_replaced_id").isNotNull())
    return named.join(items.select(F.col("item_id").alias("item_replaced_id")), "item_replaced_id", "left_anti").select("order_item_id", "item_replaced_id")


def early_references(feed: DataFrame, known: Mapping[str, DataFrame]) -> DataFrame:
    """``name`` and ``id`` of the orders, items and stores that a drop file refers to before it or
    an earlier file has brought them.  ``known`` holds the tables before the feed; those that are
    absent are not judged."""
    every, named = F.lit(True), F.col("address_text").isNotNull()
    refers = {
        "orders": every if {"order_items", "deliveries"} & set(known) else None,
        "items": every if "order_items" in known else None,
        "stores": named if "orders" in known else None,
    }
    judged = {n: (*t.CREATED_BY[n], rows) for n, rows in refers.items() if n in known and rows is not None}
    if not judged:
        return feed.sparkSession.createDataFrame([], "name string, id long")
    batch = F.col(BATCH)
    cells = F.array(*(
        F.struct(
            F.lit(n).alias("name"), F.col(key).alias("id"),
            F.when(rows, batch).alias("used"), F.when(F.col(needed).isNotNull(), batch).alias("made"),
        )
        for n, (key, needed, rows) in judged.items()
    ))
    first = feed.select(F.inline(cells)).groupBy("name", "id").agg(F.min("used").alias("used"), F.min("made").alias("made"))
    early = first.where("id IS NOT NULL AND used IS NOT NULL AND (made IS NULL OR used < made)").select("name", "id")
    stored = reduce(DataFrame.unionAll, (known[n].select(F.lit(n).alias("name"), F.col(key).alias("id")) for n, (key, _, _) in judged.items()))
    return early.join(stored, ["name", "id"], "left_anti")


def _fail_if_early(references: DataFrame) -> None:
    left = references.orderBy("name", "id").limit(20).collect()
    if left:
        shown = ", ".join(f"{r['name']} {r['id']}" for r in left)
        raise ConstraintViolation(f"model constraint audit failed: drop files refer to rows that none before brought: {shown}")


def fail_if_open(references: DataFrame) -> None:
    """Raise with the first lines whose replacement item never came."""
    left = references.orderBy("order_item_id").limit(20).collect()
    if left:
        shown = ", ".join(f"line {r['order_item_id']} names item {r['item_replaced_id']}" for r in left)
        raise ConstraintViolation(f"model constraint audit failed: {REPLACEMENT} has no item: {shown}")


def apply_feed(
    feed: DataFrame,
    store: SnapshotStore,
    base: dict,
    tables: Sequence[str] = TABLE_NAMES,
    *,
    tag: str = "",
    status: str = COMPLETE,
    more_to_come: bool = False,
    each_file_valid: bool = False,
    nulls_distinct: bool = True,
    truncate_money: bool = True,
    rows_per_piece: int = ROWS_PER_PIECE,
    extra: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]] | None = None,
) -> dict[str, int]:
    """Merge ``feed`` into ``tables`` of the snapshot ``base``, audit and commit the result.

    Only the pieces that hold keys of the feed are read as known rows, written and audited.
    With ``more_to_come`` an order line may name a replacement item that is still to come;
    such lines are stored with the snapshot and judged again by the next one.  With
    ``each_file_valid`` the references must hold after every single file, not only after the
    last one.  ``extra`` tables are built from the merged ones and committed with them.
    """
    stored = base.get("counts") or {}
    if stored.get(WITHDRAWN):
        feed = feed.join(store.read(base, [WITHDRAWN])[WITHDRAWN], SOURCE_FILE, "left_anti")
    if stored.get(RENAMINGS):
        feed = with_renamed_addresses(feed, store.read(base, [RENAMINGS])[RENAMINGS])
    layouts = {n: store.layout(base, n) for n in tables}
    layouts |= {n: _split(store, layouts[n], SPLIT_BY[n], rows_per_piece) for n in tables if n in SPLIT_BY}
    touched = touched_ranges(feed, {n: lo.width for n, lo in layouts.items() if lo.width})
    hit = {n: [p for p in lo.pieces if p.range is None or p.range in touched[n]] if lo.width else lo.pieces for n, lo in layouts.items()}
    append = [n for n in tables if n in DICTIONARIES and len(layouts[n].pieces) < MOST_APPENDED]
    state = {
        n: conform(store.read_pieces(hit[n]), TABLES[n].schema) if hit[n]
        else store.spark.createDataFrame([], TABLES[n].schema)
        for n in tables
    }
    last_ids = {n: lo.last_id for n, lo in layouts.items() if lo.width}
    plan = model_plan(
        feed, state, nulls_distinct=nulls_distinct, truncate_money=truncate_money, last_ids=last_ids, only_new=append
    )
    made: dict[str, Rewrite] = {}

    def rewrite(name: str) -> Callable[[Mapping[str, DataFrame]], Rewrite]:
        layout = layouts[name]
        kept = layout.pieces if name in append else [p for p in layout.pieces if p not in hit[name]]

        def build(built: Mapping[str, DataFrame]) -> Rewrite:
            made[name] = Rewrite(
                plan[name](built), TABLES[name].primary_key, kept, SPLIT_BY.get(name), layout.width, name in CLUSTERED
            )
            return made[name]

        return build

    left_open = None
    if stored.get(OPEN_REFERENCES):
        left_open = store.read(base, [OPEN_REFERENCES])[OPEN_REFERENCES]
    can_check = "items" in tables and "order_items" in tables
    merged = {n: rewrite(n) for n in tables}
    merged |= {n: store.layout(base, n) for n in (RENAMINGS, WITHDRAWN) if n in stored}
    unresolved = lambda built: open_references(made["order_items"].written, built["items"], left_open)
    if more_to_come and can_check:
        merged[OPEN_REFERENCES] = unresolved

    def check(written: Mapping[str, DataFrame]) -> dict[str, int]:
        # Dictionaries are small against the rest and their new texts must differ from all others.
        changed = {n: written[n] if n in DICTIONARIES else made[n].written for n in tables}
        broken, _ = check_all(changed, {n: written[n] for n in tables})
        _fail_if_broken([b for b in broken if b[0] != REPLACEMENT])
        if each_file_valid:
            _fail_if_early(early_references(feed, state))
        if can_check and not more_to_come and (left_open is not None or broken):
            fail_if_open(unresolved(written))
        return {}

    depends = {**DEPENDS, OPEN_REFERENCES: ("items", "order_items"), **{n: tuple(tables) for n in extra or {}}}
    return store.publish({**merged, **(extra or {})}, audit=check, tag=tag, depends=depends, status=status)


def _done(snapshot: dict) -> list[str]:
    """Drop files that a refresh stopped part-way had applied up to ``snapshot``."""
    return json.loads(snapshot.get("tag") or "{}").get("done") or []


def pending_files(feed: DataFrame, done: Collection[str] | None = None) -> list[str]:
    """Names of the feed's drop files that are not in ``done``, ascending.

    Only the distinct file names reach the driver, never rows of the feed.
    """
    names = feed.select(SOURCE_FILE).distinct().collect()
    return sorted({r[0] for r in names}.difference(done or ()))


def refresh(
    feed: DataFrame,
    store: SnapshotStore,
    *,
    files_per_step: int | None = None,
    nulls_distinct: bool = True,
    truncate_money: bool = True,
    rows_per_piece: int = ROWS_PER_PIECE,
) -> dict[str, int]:
    """Apply ``feed`` to the latest complete snapshot of ``store``.

    Every drop file of the feed is applied, whatever its name and whether or not an
    earlier refresh applied it.  With ``files_per_step`` the feed is applied that many
    files at a time, in name order.  Each step is logged with the files done so far, but
    only the last one is published.  A run stopped part-way leaves a step that never ended;
    the next call marks it abandoned and applies the files that are left, so the result
    equals one uninterrupted run.  An order line may name a replacement item that a later
    file brings; the run fails if none does.
    """
    store.abandon_incomplete()
    base = store.latest_step() or store.latest()
    if base is None:
        raise ValueError("the store has no complete snapshot to refresh")
    options = {"nulls_distinct": nulls_distinct, "truncate_money": truncate_money, "rows_per_piece": rows_per_piece}
    done = _done(base)
    if not done and not files_per_step:
        return _model_counts(apply_feed(feed, store, base, **options))
    files = pending_files(feed, done)
    size = files_per_step or max(len(files), 1)
    # A run stopped after its last file still has to publish.
    steps = [files[i : i + size] for i in range(0, len(files), size)] or [[]]
    for n, step in enumerate(steps, 1):
        done, last = [*done, *step], n == len(steps)
        apply_feed(
            feed.where(F.col(SOURCE_FILE).isin(step)), store, store.latest_step() or base,
            tag=json.dumps({"done": [] if last else done}), status=COMPLETE if last else STEP, more_to_come=not last, **options,
        )
    return _model_counts(store.latest()["counts"])


def _model_counts(counts: Mapping[str, int]) -> dict[str, int]:
    return {name: counts[name] for name in TABLE_NAMES}
