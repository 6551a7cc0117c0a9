"""Nearest neighbours by inner product with an adaptive scan of dimensions.

Vectors get one more component that makes them all equally long, after which the largest inner
product is the smallest distance. They are then rotated at random, so that any few leading
dimensions estimate the whole distance, and assigned to the lists of an inverted file. A sample of
the vectors bounds how far the nearest of a query can be. Within each list that a query probes,
distances are summed up in blocks of dimensions; after every block a hypothesis test abandons the
candidates that can hardly lie within the bound. Survivors are scored exactly on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS_AT_ONCE = 16
DOUBT = 2.1
# Share of pairs below which they are followed one by one.
FEW = 0.02
PAIRS_AT_ONCE = 2_000_000


def _valid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors of doubles: no nulls, no infinite or missing components, not all zero."""
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & sound & F.exists(v, lambda x: x != 0)) \
        .select(F.col(id_col).cast("long").alias("vec_id"), v.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means over the sample."""
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        own = np.argmax(sample @ centres.T - (centres ** 2).sum(1) / 2, axis=1)
        for k in np.unique(own):
            centres[k] = sample[own == k].mean(0)
    return centres


def _bounds(ids: np.ndarray, queries: np.ndarray, near: np.ndarray, sample: tuple, longest: float, k: int) -> np.ndarray:
    """Squared distances within which each query has k vectors in the lists ``near`` it, as the sample shows."""
    sample_ids, sample, sample_lists = sample
    probed = np.zeros((len(queries), sample_lists.max(initial=near.max(initial=0)) + 1), bool)
    np.put_along_axis(probed, near, True, axis=1)
    bounds = np.full(len(queries), np.inf)
    for at in range(0, len(queries) if len(sample) > k else 0, 64):
        products = queries[at:at + 64] @ sample.T
        products[(ids[at:at + 64, None] == sample_ids) | ~probed[at:at + 64, sample_lists]] = -np.inf
        bounds[at:at + 64] = -2 * np.partition(products, -k, axis=1)[:, -k]
    return bounds + longest ** 2 + (queries ** 2).sum(1)


def _likely_pairs(aims: np.ndarray, turned: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the queries and candidates whose distance no test of its leading dimensions puts beyond the bound.

    Blocks of columns are summed up for all pairs at once until few are left, then for those alone.
    """
    size = turned.shape[1]
    partial, pairs = np.zeros((len(aims), len(turned))), None
    for at in range(0, size, COLUMNS_AT_ONCE):
        stop = min(at + COLUMNS_AT_ONCE, size)
        most = bounds * stop / size * (1 + (DOUBT / math.sqrt(stop) if stop < size else 1e-9)) ** 2
        aim, block = aims[:, at:stop], turned[:, at:stop]
        if pairs is None:
            partial += (aim ** 2).sum(1)[:, None] - 2 * aim @ block.T + (block ** 2).sum(1)
            likely = partial <= most[:, None]
            if stop == size or np.count_nonzero(likely) < FEW * likely.size:
                pairs = np.nonzero(likely)
                partial = partial[pairs]
            else:
                partial[~likely] = np.inf
        else:
            partial += ((aim[pairs[0]] - block[pairs[1]]) ** 2).sum(1)
            likely = partial <= most[pairs[0]]
            pairs, partial = (pairs[0][likely], pairs[1][likely]), partial[likely]
    return pairs


def _nearest(candidates: tuple, queries: tuple, longest: float, rotation: np.ndarray, k: int) -> Iterator[tuple]:
    """Query ids, vector ids and scores of the k nearest candidates of each query within one part of a list."""
    ids, vectors = candidates
    query_ids, aims, bounds = queries
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    turned = np.hstack([vectors, rest[:, None]]) @ rotation
    slack = 1e-9 * longest ** 2
    rows = max(1, PAIRS_AT_ONCE // len(ids))
    for at in range(0, len(aims), rows):
        asked, aim = query_ids[at:at + rows], aims[at:at + rows]
        q, c = _likely_pairs(aim @ rotation[:-1], turned, bounds[at:at + rows] + slack)
        other = asked[q] != ids[c]
        q, c = q[other], c[other]
        score = (vectors[c] * aim[q]).sum(1)
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        yield asked[q[best]], ids[c[best]], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", probe_share: float = 0.75, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, its own id excepted.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product in double precision;
    ties go to the smaller id. Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do those that differ in length from most. Extra columns are left out. Repeated ids
    are candidates like any others. An empty table gives no rows.

    The lists are fitted on at most about ``sample_rows`` vectors and hold every vector. The same sample
    bounds the distances worth following by its ``2 * k`` nearest, which leaves enough where the scan
    misses some. Each query probes the ``probe_share`` of lists that lie nearest. Lists are searched in parts of bounded size,
    whose candidates and queries both come in blocks, so that one list with a third of all vectors
    is shared out over many tasks.
    """
    sound, asked = _valid(vectors, id_col, vector_col), _valid(queries, id_col, vector_col)
    sizes = sound.groupBy(F.size("vector").alias("n")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("far"))
    common = sizes.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return sound.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows, longest = common["n"], common["rows"], math.sqrt(common["far"])
    sound, asked = (df.where(F.size("vector") == size) for df in (sound, asked))
    step = max(1, rows // sample_rows)
    drawn = sound.where(F.pmod(F.xxhash64("vec_id"), F.lit(step)) == 0).limit(2 * sample_rows).toArrow()
    sample_ids, sample = drawn["vec_id"].to_numpy(), _matrix(drawn["vector"].combine_chunks()).reshape(-1, size)
    lists = max(1, min(4096, int(math.sqrt(rows) / 2), len(sample) // 200))
    probes = max(1, math.ceil(probe_share * lists))
    wide = lambda m: np.hstack([m, np.sqrt(np.maximum(longest ** 2 - (m ** 2).sum(1), 0))[:, None]])
    centres = _centres(wide(sample), lists) if len(sample) else np.zeros((1, size + 1))
    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((size + 1, size + 1)))[0]
    offset = (centres ** 2).sum(1) / 2
    own_list = lambda m: np.argmax(wide(m) @ centres.T - offset, axis=1)
    shared = sound.sparkSession.sparkContext.broadcast((sample_ids, sample, own_list(sample)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array(own_list(_matrix(batch.column(1))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([own, *batch.columns], names=["list", "vec_id", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aims = _matrix(batch.column(1))
            near = np.argsort(-(aims @ centres[:, :-1].T - offset), axis=1)[:, :probes]
            bounds = _bounds(batch.column(0).to_numpy(), aims, near, shared.value, longest, 2 * k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32())), *batch.columns, pa.array(bounds)],
                names=["lists", "vec_id", "vector", "bound"])

    held = sound.mapInArrow(assign, "list int, vec_id long, vector array<double>")
    members = {r["list"]: r["rows"] for r in held.groupBy("list").agg(F.count("*").alias("rows")).collect()}
    block = int(min(max(2 * rows / lists, 256), 16_384))
    parts = F.create_map(*[F.lit(v) for n, m in sorted(members.items()) for v in (n, -(-m // block))])
    query_blocks = max(1, -(-asked.count() * probes // (lists * block)))
    asked_in = asked.mapInArrow(probe, "lists array<int>, vec_id long, vector array<double>, bound double") \
        .select(F.explode("lists").alias("list"), "vec_id", "vector", "bound").where(parts[F.col("list")].isNotNull()) \
        .withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))) \
        .select("list", F.explode(F.sequence(F.lit(0), parts[F.col("list")] - 1)).alias("part"), "q", "vec_id",
                "vector", "bound")
    held_in = held.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("list")]).cast("int")) \
        .select("list", "part", F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("q"), "vec_id", "vector")

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [(np.array([], np.int64), np.array([], np.int64), np.array([]))]
        if len(candidates) and len(wanted):
            held, asked = ((t["vec_id"].to_numpy(), _matrix(t["vector"].combine_chunks())) for t in (candidates, wanted))
            found += _nearest(held, (*asked, wanted["bound"].to_numpy()), longest, rotation, k)
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))

    key = ["list", "part", "q"]
    near = held_in.groupBy(*key).cogroup(asked_in.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")
