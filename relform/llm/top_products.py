"""Exact search for the vectors with the largest inner products.

Vectors are taken in order of descending length, in blocks.  Both sides are rotated so that
the first components hold most of the length (the right singular vectors of the data, from
its Gram matrix).  A partial product over the first components plus the Cauchy-Schwarz bound
of the rest, the product of the two remaining lengths, limits what a candidate can reach;
candidates that cannot reach the query's present k-th best score are never multiplied out.
The longest block is searched first; it gives every query a score to beat, and later blocks
whose length alone cannot beat it are left out before any data moves.  Final scores are exact
integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.llm.tables import python_workers_find_package, read
from relform.sources.work import materialize

SCALE = 256
BLOCK_VECTORS = 4096
QUERY_VECTORS = 512
BEST = 5

_BLOCK = "block long, longest double, ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score long"
_ROUNDING = 1e-9


def scaled(embedding: str, scale: int) -> Column:
    """Whole-number components, rounded down; NULL unless every component is a finite number."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors, largest singular value first.

    Tasks add up ``width`` x ``width`` products, so what reaches the driver does not grow with
    the number of vectors.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                part = _matrix(batch["vector"], width).astype(float)
                gram += part.T @ part
        yield pd.DataFrame({"cell": np.arange(width * width), "value": gram.ravel()})

    cells = vectors.select("vector").mapInPandas(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(width * width)
    for row in cells.collect():
        gram[row["cell"]] = row["value"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1].copy()


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; what a shorter vector lacks counts as zero."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """``vectors`` (``id``, ``vector``) in blocks of up to ``rows``, each one row of bytes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), rows):
                part = batch.iloc[i : i + rows]
                matrix = _matrix(part["vector"], width)
                yield pd.DataFrame({
                    "block": [0], "longest": [float(np.sqrt((matrix.astype(float) ** 2).sum(1).max()))],
                    "ids": [part["id"].to_numpy(np.int64).tobytes()], "vectors": [matrix.tobytes()],
                })

    return vectors.select("id", "vector").mapInPandas(cut, _BLOCK)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 beat: np.ndarray, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of a block for each query, but for those that cannot reach ``beat``."""
    head = max(1, turn.shape[1] // 4)
    c, q = vectors @ turn, queries @ turn
    c_rest, q_rest = np.linalg.norm(c[:, head:], axis=1), np.linalg.norm(q[:, head:], axis=1)
    slack = _ROUNDING * (1 + np.linalg.norm(c, axis=1).max() * np.linalg.norm(q, axis=1))
    found = []
    for i, query in enumerate(queries):
        most = c[:, :head] @ q[i, :head] + c_rest * q_rest[i] + slack[i]
        most[ids == query_ids[i]] = -np.inf
        least = beat[i]
        if len(most) > k:
            first = np.argpartition(-most, k - 1)[:k]
            if np.isfinite(most[first]).all():
                least = max(least, (vectors[first] @ query).min())
        open_ = np.flatnonzero((most >= least) & (most > -np.inf))
        scores = vectors[open_] @ query
        best = np.lexsort((ids[open_], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[open_][best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def _search(pairs: DataFrame, width: int, turn: np.ndarray, k: int) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                whole = lambda b: np.frombuffer(b, np.int64)
                yield search_block(
                    whole(row.ids), whole(row.vectors).reshape(-1, width), whole(row.query_ids),
                    whole(row.queries).reshape(-1, width), np.frombuffer(row.beat, np.float64), turn, k,
                )

    return pairs.select("ids", "vectors", "query_ids", "queries", "beat").mapInPandas(search, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` vectors with the
    largest inner product with each query, ties to the smaller id.

    Both tables have ``id`` (long) and ``vector`` (array of long).  A vector with the query's
    id is the query itself and no candidate.  NULL ids and vectors take no part, an id that is
    repeated among the queries is one query, and components that a shorter vector lacks count
    as zero.  Products must fit a long.
    """
    spark = vectors.sparkSession
    python_workers_find_package(spark)
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    vectors = materialize(vectors.where(usable).withColumn("squares", length), "vectors")
    queries = materialize(queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    turn = rotation(vectors, width)
    ordered = vectors.repartitionByRange(n // BLOCK_VECTORS + 1, F.desc("squares"), "id").sortWithinPartitions(F.desc("squares"), "id")
    blocks = materialize(_blocks(ordered, width, BLOCK_VECTORS).withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    first = blocks.agg(F.max_by("block", "longest")).first()[0]

    def groups(beat: DataFrame) -> DataFrame:
        """The queries in blocks, with the score each has to reach."""

        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), QUERY_VECTORS):
                    part = batch.iloc[i : i + QUERY_VECTORS]
                    matrix = _matrix(part["vector"], width)
                    lengths = np.sqrt((matrix.astype(float) ** 2).sum(1))
                    reach = part["beat"].to_numpy(float) / np.maximum(lengths, 1e-300)
                    yield pd.DataFrame({
                        "needed": [float(reach.min())], "query_ids": [part["id"].to_numpy(np.int64).tobytes()],
                        "queries": [matrix.tobytes()], "beat": [part["beat"].to_numpy(float).tobytes()],
                    })

        return beat.select("id", "vector", "beat").mapInPandas(cut, "needed double, query_ids binary, queries binary, beat binary")

    longest = blocks.where(F.col("block") == first)
    start = groups(queries.withColumn("beat", F.lit(float("-inf")))).withColumn("block", F.lit(first).cast("long"))
    found = materialize(_best(_search(start.join(longest, "block"), width, turn, k), k), "first-block")
    score = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("beat"))
    waiting = queries.join(score, "id", "left").withColumn("beat", F.coalesce("beat", F.lit(float("-inf"))))
    waiting = materialize(groups(waiting), "query-blocks")
    # A block is sent only to queries that its longest vector could still satisfy.
    numbers = blocks.where(F.col("block") != F.lit(first)).select(F.col("block"), "longest")
    asked = numbers.join(waiting, F.col("longest") * (1 + _ROUNDING) >= F.col("needed"))
    rest = _search(asked.drop("longest").join(blocks, "block"), width, turn, k)
    best = _best(found.select("query_id", "vec_id", "score").unionAll(rest), k)
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), scaled("embedding", SCALE).alias("vector"))
    return largest_products(vectors, vectors.where(F.col("id") % 50 == 0))
