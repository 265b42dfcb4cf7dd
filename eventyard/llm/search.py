"""Exact top-k search by inner product with MaxScore over sharded impact postings.

Vectors are turned into integer impacts, one posting list for each dimension and
shard. A query's dimensions are ordered by how much they can change a score. With
the k-th best score found so far, the bounds part them in two: the essential ones
are summed for all rows of the shard, the others are probed only for rows that can
still reach the best k. That score passes on to the next shard of the task, and
the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.storage import saved

SHARD_ROWS = 4096
QUERY_ROWS = 512
SCALE = 256
PROBED_AT_ONCE = 8
FIRST_ROWS = 64
NO_BAR = -(1 << 62)


def shard_top(
    queries: np.ndarray, query_ids: np.ndarray, impacts: np.ndarray, ids: np.ndarray, k: int, bars: np.ndarray | None = None
) -> list[tuple]:
    """The rows of one shard that may be among the best ``k`` of each query: (query id, id, score).

    ``bars`` holds each query's k-th best score so far and is raised in place;
    rows below it are left out. Scores are exact integers.
    """
    bars = np.full(len(queries), NO_BAR) if bars is None else bars
    found = []
    high, low = impacts.max(axis=0), impacts.min(axis=0)
    postings = np.ascontiguousarray(impacts.T)
    for at, (query, own) in enumerate(zip(queries, query_ids)):
        most, least = np.maximum(query * high, query * low), np.minimum(query * high, query * low)
        order = np.argsort(least - most, kind="stable")
        # The most and the least that the dimensions from each place on can add.
        open_most, open_least = (np.append(np.cumsum(bound[order][::-1])[::-1], 0) for bound in (most, least))
        others = np.flatnonzero(ids != own)
        first = others[:FIRST_ROWS]
        bar = bars[at]
        if len(first) >= k:
            bar = max(bar, np.partition(impacts[first] @ query, -k)[-k])
        done = min(int((open_most - open_least >= bar - open_least[0]).sum()), len(order))
        if open_most[0] < bar or not len(others):
            continue
        essential = order[:done]
        alive, score = others, (query[essential] @ postings[essential])[others]
        while True:
            if len(alive) >= k:
                bar = max(bar, np.partition(score, -k)[-k] + open_least[done])
            keep = score + open_most[done] >= bar
            alive, score = alive[keep], score[keep]
            if done == len(order) or not len(alive):
                break
            probed = order[done : done + PROBED_AT_ONCE]
            score = score + query[probed] @ postings[np.ix_(probed, alive)]
            done += len(probed)
        best = np.lexsort((ids[alive], -score))[:k]
        bars[at] = bar
        found += [(int(own), int(ids[alive[i]]), int(score[i])) for i in best]
    return found


def _matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """The lists as rows of a matrix, at least ``width`` wide, with zeros behind shorter ones."""
    ends = np.diff(column.offsets.to_numpy())
    starts = np.repeat(np.cumsum(ends) - ends, ends)
    out = np.zeros((len(ends), max(width, ends.max(initial=0))), np.int64)
    out[np.repeat(np.arange(len(ends)), ends), np.arange(len(starts)) - starts] = column.flatten().to_numpy()
    return out


def _search(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass each shard's blocks of queries by it; the shard itself comes first, as block -1."""
    bars: dict[int, np.ndarray] = {}
    ids = impacts = None
    for batch in batches:
        for i, block in enumerate(batch.column("block").to_pylist()):
            rows = batch.column("rows").slice(i, 1).flatten()
            if block < 0:
                ids, impacts = rows.field("vec_id").to_numpy(), _matrix(rows.field("impacts"))
                continue
            queries = _matrix(rows.field("impacts"), impacts.shape[1])
            impacts = np.pad(impacts, ((0, 0), (0, queries.shape[1] - impacts.shape[1])))
            bar = bars.setdefault(block, np.full(len(queries), NO_BAR))
            found = shard_top(queries, rows.field("vec_id").to_numpy(), impacts, ids, k, bar)
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best rows for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates
    are all rows but the query's own. Components x become floor(256 * x). Equal
    scores go to the smaller id. Vectors that are null or hold null, NaN or
    infinite components take no part; an empty vector scores 0; a repeated id
    counts once; shorter vectors have zeros in the missing dimensions.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    impacts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = vectors.filter("vec_id is not null and embedding is not null").filter(finite)
    rows = saved(usable.select("vec_id", impacts.alias("impacts")).groupBy("vec_id").agg(F.min("impacts").alias("impacts")), "impacts")
    counts = rows.agg(F.count("*").alias("all"), F.count(F.when(F.col("vec_id") % every == 0, 1)).alias("asked")).first()
    shards, blocks = -(-counts["all"] // SHARD_ROWS) or 1, -(-counts["asked"] // QUERY_ROWS) or 1
    spread = F.xxhash64("vec_id")
    packed = F.array_sort(F.collect_list(F.struct("vec_id", "impacts"))).alias("rows")
    sharded = rows.groupBy(F.pmod(spread, F.lit(shards)).alias("shard")).agg(packed).withColumn("block", F.lit(-1).cast("long"))
    asked = rows.filter(F.col("vec_id") % every == 0).groupBy(F.pmod(spread, F.lit(blocks)).alias("block")).agg(packed)
    # A shard moves once; every block of queries goes to it.
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("shard", F.col("shard").cast("long"))
    work = sharded.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "block")
    found = work.select("block", "rows").mapInArrow(partial(_search, k), "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
