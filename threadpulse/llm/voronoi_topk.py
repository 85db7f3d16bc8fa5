"""Exact top-k search by inner product as a Voronoi join.

Queries and data are grouped by their nearest pivot.  A summary of each group
(its size, its radius and its greatest length) bounds the scores between a
group of queries and a group of data.  Groups that are sure to hold k better
rows rule out the others.  Query groups are put into blocks of bounded
size, data groups into parts, and each row goes only to the blocks that may need
its group, where the block's queries find their top k of the part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.storage import stored

# The number of pivots grows with the square root of the number of rows.
PIVOTS = (32, 1_024)
ROWS_PER_SQUARED_PIVOT = 256
PART_ROWS = 20_000
QUERY_ROWS = 4_000


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.int64)


def inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer products; floating-point arithmetic where it is exact."""
    largest = float(np.abs(queries).max()) * float(np.abs(data).max()) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(float) @ data.astype(float).T).astype(np.int64)
    return queries @ data.T


def _group(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the nearest pivot, the distance to it and the vector's length."""
    def run(batches):
        for rows in batches:
            if len(rows):
                v = _matrix(rows["v"]).astype(float)
                squares = ((v ** 2).sum(axis=1)[:, None] - 2 * v @ pivots.T
                           + (pivots ** 2).sum(axis=1))
                cell = squares.argmin(axis=1)
                rows["cell"] = cell.astype(np.int32)
                rows["distance"] = np.linalg.norm(v - pivots[cell], axis=1)
                rows["length"] = np.linalg.norm(v, axis=1)
                yield rows

    return vectors.mapInPandas(
        run, "id bigint, v array<bigint>, is_query boolean, cell int, distance double, "
             "length double")


def needed_groups(data: pd.DataFrame, queries: pd.DataFrame, pivots: np.ndarray,
                  k: int) -> list[tuple[int, int]]:
    """Pairs of query group and data group that may share a top-k pair.

    For a query q of group i and a row x of group j, with pivots p and radii r,
    |q.x - p_i.p_j| is at most |p_i| r_j + |p_j| r_i + r_i r_j.
    """
    pairs = []
    lengths = np.linalg.norm(pivots, axis=1)
    to, counts, radius = data["cell"].to_numpy(), data["n"].to_numpy(), data["radius"].to_numpy()
    for cell, own in zip(queries["cell"], queries["radius"]):
        middle = pivots[to] @ pivots[cell]
        slack = lengths[cell] * radius + lengths[to] * own + own * radius
        sure = np.argsort(-(middle - slack))
        # The query itself is no candidate, so one row more has to be ahead.
        enough = np.searchsorted(np.cumsum(counts[sure]), k + 1)
        floor = (middle - slack)[sure[enough]] if enough < len(sure) else -np.inf
        pairs += [(int(cell), int(j)) for j in to[middle + slack >= floor - 1e-6]]
    return pairs


def query_blocks(queries: pd.DataFrame, rows: int = QUERY_ROWS) -> dict[int, tuple[int, int]]:
    """First block and number of blocks of every query group.  Small groups share a
    block, groups of more than ``rows`` queries have several of their own."""
    blocks, block, held = {}, 0, 0
    for cell, n in zip(queries["cell"], queries["n"]):
        if held and held + n > rows:
            block, held = block + 1, 0
        blocks[int(cell)] = (block, int(n) // rows + 1)
        held += n
        if n >= rows:
            block, held = block + int(n) // rows + 1, 0
    return blocks


def _choose_pivots(whole: DataFrame, count: int | None) -> np.ndarray:
    """Some of the vectors, picked by the hash of their id."""
    rows = whole.count()
    if count is None:
        count = int(np.clip((rows / ROWS_PER_SQUARED_PIVOT) ** 0.5, *PIVOTS))
    # Few more than needed pass the filter, so that tasks don't send whole samples each.
    few = whole.filter(F.pmod(F.xxhash64("id"), F.lit(max(rows, 1))) < 4 * count)
    sample = few.orderBy(F.xxhash64("id"), "id").limit(count).select("v").toPandas()
    if sample.empty:
        sample = whole.limit(1).select("v").toPandas()
    return np.unique(_matrix(sample["v"]), axis=0).astype(float) if len(sample) else np.zeros((0, 0))


def top_k(vectors: DataFrame, is_query: Column, k: int,
          pivot_count: int | None = None) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query.

    ``vectors`` has the columns vec_id and embedding (integers).  Every row but
    the query's own is a candidate; ties go to the smaller vec_id.  Vectors
    that are null, hold a null or are empty take no part.  Vectors must have
    the same length, or an error tells so.  Products must fit a 64-bit integer.  Rows that repeat a
    vec_id are candidates each, but not for one another.

    Columns: query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("bigint").alias("id"),
                           F.col("embedding").cast("array<bigint>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(
        "id is not null and size(v) > 0 and forall(v, x -> x is not null)")
    lengths = whole.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} components")
    pivots = _choose_pivots(whole, pivot_count)
    schema = "query_id bigint, vec_id bigint, score bigint"
    if not len(pivots):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    grouped = stored(_group(whole, pivots), "voronoi-groups")
    summary = [F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")]
    data = grouped.groupBy("cell").agg(*summary).toPandas()
    queries = grouped.filter("is_query").groupBy("cell").agg(*summary).toPandas()
    parts = dict(zip(data["cell"], data["n"] // PART_ROWS + 1))
    blocks = query_blocks(queries)
    pairs = needed_groups(data, queries, pivots, k)
    # Both tables have at most one row per pair of pivots, whatever the data's size.
    needed = F.broadcast(spark.createDataFrame(
        [(i, j, int(parts[j]), *blocks[i]) for i, j in pairs],
        "query_cell int, data_cell int, parts int, first int, spread int"))
    needing = F.broadcast(spark.createDataFrame(
        sorted({(j, int(parts[j]), *blocks[i]) for i, j in pairs}),
        "data_cell int, parts int, first int, spread int"))
    asked = (grouped.filter("is_query").join(needed, F.col("cell") == F.col("query_cell"))
             .select(F.col("id").alias("query_id"), F.col("v").alias("query"), "data_cell",
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     (F.col("first") + F.pmod(F.xxhash64("id"), "spread")).cast("int")
                     .alias("block")))
    searched = (grouped.join(needing, F.col("cell") == F.col("data_cell"))
                .select("id", "v", "data_cell",
                        F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"),
                        F.explode(F.sequence("first", F.col("first") + F.col("spread") - 1))
                        .alias("block")))

    def solve(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        x = x.sort_values("id")
        ids, rows, found = x["id"].to_numpy(), _matrix(x["v"]), []
        for at in range(0, len(q), 256):
            own = q.iloc[at:at + 256]
            scores = inner_products(_matrix(own["query"]), rows)
            for query, line in zip(own["query_id"], scores):
                other = np.flatnonzero(ids != query)
                line = line[other]
                if len(line) > k:
                    floor = np.partition(line, len(line) - k)[len(line) - k]
                    keep = np.flatnonzero(line >= floor)
                    keep = keep[np.argsort(-line[keep], kind="stable")][:k]
                    other, line = other[keep], line[keep]
                found.append((np.full(len(other), query), ids[other], line))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["data_cell", "part", "block"]
    best = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(solve, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
