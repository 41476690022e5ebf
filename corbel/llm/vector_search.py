"""Nearest neighbours by inner product, giving up on far candidates after a few dimensions.

Vectors get one more component that makes all of them equally long, so the largest inner
product is the smallest distance, and are turned by a random rotation, so any few components
tell as much as any others. They are kept in lists around centres; a query probes the nearest
lists. Within a list, distances are summed over blocks of columns. After each block a
hypothesis test compares the distance so far, scaled up to all dimensions, with the distance
the query already knows to be good enough, and abandons candidates that are almost surely
farther. Those that remain are scored exactly on the original vectors.

Copies of a vector are searched once and take part with the ids that can reach a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corbel.session import fresh_path
from corbel.sources.tables import read_table

#: Vectors that the centres and the first bound of every query are taken from.
SAMPLE_VECTORS = 20_000
#: Share of the lists that a query probes.
PROBED = 0.85
#: Width of a block of columns, and how sure a test must be (standard deviations, roughly).
COLUMNS, DOUBT = 16, 2.1
MOST_LISTS = 1024
#: Vectors of a list that are searched together, and the parts that they are packed in before that.
BLOCK_VECTORS, PART_VECTORS = 2048, 256
#: What a task compares at a time: queries with candidates, and then pairs in double precision.
QUERIES_AT_ONCE, VECTORS_AT_ONCE, PAIRS_AT_ONCE = 256, 512, 1 << 14
#: A query's bound admits so many times the neighbours asked for, as some lie in lists it does not probe.
SPARE = 8


@dataclass
class Index:
    """What every task needs to know: the rotation, the common length, the centres and a rotated sample."""

    rotation: np.ndarray
    longest: float
    centres: np.ndarray
    sample: np.ndarray

    def turned(self, vectors: np.ndarray, candidates: bool) -> np.ndarray:
        """Rotated vectors; candidates are first brought to the common length."""
        vectors = vectors.astype(np.float64, copy=False)
        spare = np.maximum(self.longest - np.einsum("ij,ij->i", vectors, vectors), 0) if candidates else np.zeros(len(vectors))
        return (np.c_[vectors, np.sqrt(spare)] @ self.rotation).astype(np.float32)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def build_index(sample: np.ndarray, longest: float, lists: int, seed: int = 0) -> Index:
    """Rotation and k-means centres from a sample of vectors."""
    random = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    index = Index(rotation, longest, np.zeros((0, size), np.float32), np.zeros((0, size), np.float32))
    index.sample = index.turned(sample, candidates=True)
    centres = index.sample[random.choice(len(sample), min(lists, len(sample)), replace=False)].copy()
    for _ in range(8):
        nearest = squared_distances(index.sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, index.sample)
        members = np.bincount(nearest, minlength=len(centres))
        centres[members > 0] = sums[members > 0] / members[members > 0, None]
    index.centres = centres
    return index


def scan(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, room: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that no test has ruled out.

    ``bounds`` are squared distances within which every query has enough neighbours anyway, and
    ``room`` is what rounding may add to a distance.
    """
    size = queries.shape[1]
    query = candidate = so_far = None
    for start in range(0, size, COLUMNS):
        block = slice(start, start + COLUMNS)
        if query is None:
            part = squared_distances(queries[:, block], vectors[:, block])
        else:
            apart = queries[query, block] - vectors[candidate, block]
            so_far += np.einsum("ij,ij->i", apart, apart)
            part = so_far
        seen = min(start + COLUMNS, size)
        slack = (1 + DOUBT / math.sqrt(seen)) ** 2 if seen < size else 1 + 1e-5
        limit = bounds * slack * seen / size + room
        if query is None:
            query, candidate = np.nonzero(part <= limit[:, None])
            so_far = part[query, candidate]
        else:
            kept = part <= limit[query]
            query, candidate, so_far = query[kept], candidate[kept], so_far[kept]
    return query, candidate


def _products(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the pairs of rows ``left`` and ``right``, in double precision."""
    out = np.empty(len(left))
    for at in range(0, len(left), PAIRS_AT_ONCE):
        own = slice(at, at + PAIRS_AT_ONCE)
        out[own] = np.einsum("ij,ij->i", a[left[own]].astype(np.float64), b[right[own]].astype(np.float64))
    return out


def closest(
    index: Index, queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``query, candidate, score`` of the ``k`` best candidates of each query, and of all equal to the last.

    Works through ``QUERIES_AT_ONCE`` queries and ``VECTORS_AT_ONCE`` candidates at a time, so memory does not grow
    with the pairs that survive, and tightens a query's bound once it has ``k`` candidates.
    """
    turned = index.turned(vectors, candidates=True)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        asked = queries[start : start + QUERIES_AT_ONCE]
        sought = index.turned(asked, candidates=False)
        norms = np.einsum("ij,ij->i", asked, asked, dtype=np.float64)
        limits = bounds[start : start + QUERIES_AT_ONCE].copy()
        query = candidate = np.zeros(0, np.int64)
        scores = np.zeros(0)
        for at in range(0, len(vectors), VECTORS_AT_ONCE):
            left, right = scan(sought, limits, turned[at : at + VECTORS_AT_ONCE], room=1e-5 * index.longest)
            query, candidate = np.r_[query, left], np.r_[candidate, right + at]
            scores = np.r_[scores, _products(asked, vectors, left, right + at)]
            order = np.lexsort((-scores, query))
            query, candidate, scores = query[order], candidate[order], scores[order]
            first = np.searchsorted(query, np.arange(len(asked) + 1))
            full = np.flatnonzero(np.diff(first) >= k)
            last = np.full(len(asked), -np.inf)
            last[full] = scores[first[full] + k - 1]
            limits = np.minimum(limits, norms + index.longest - 2 * last)
            kept = scores >= last[query]
            query, candidate, scores = query[kept], candidate[kept], scores[kept]
        yield query + start, candidate, scores


def _listed(index: Index, k: int, queries: bool, kind: str):
    """Pack vectors by list: a candidate lies in one, a query goes to all that it probes."""
    probed = math.ceil(PROBED * len(index.centres)) if queries else 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_VECTORS):
                batch = whole.slice(start, BLOCK_VECTORS)
                keys = batch.column(0).to_numpy().astype(np.int64)
                vectors = np.asarray(batch.column(1).flatten(), dtype=kind).reshape(len(keys), -1)
                turned = index.turned(vectors, candidates=not queries)
                lists = np.argsort(squared_distances(turned, index.centres), axis=1)[:, :probed]
                bounds = np.full(len(keys), np.inf)
                known = SPARE * k
                if queries and len(index.sample) > known:
                    for at in range(0, len(keys), QUERIES_AT_ONCE):
                        near = squared_distances(turned[at : at + QUERIES_AT_ONCE], index.sample)
                        bounds[at : at + QUERIES_AT_ONCE] = np.partition(near, known, axis=1)[:, known]
                for number in np.unique(lists):
                    own = np.flatnonzero((lists == number).any(axis=1))
                    for at in range(0, len(own), PART_VECTORS):
                        part = own[at : at + PART_VECTORS]
                        yield pa.record_batch(
                            {
                                "list": pa.array([int(number)], pa.int32()),
                                "keys": pa.array([keys[part].tobytes()]),
                                "vectors": pa.array([vectors[part].tobytes()]),
                                "bounds": pa.array([bounds[part].tobytes()]),
                            }
                        )

    return pack


_PACKED = "list int, keys binary, vectors binary, bounds binary"


def _joined(table: pa.Table) -> pa.Table:
    """The packed vectors of several rows in one."""
    columns = {name: [b"".join(table.column(name).to_pylist())] for name in ("keys", "vectors", "bounds")}
    return pa.table({"list": table.column("list").slice(0, 1)} | {name: pa.array(v, pa.binary()) for name, v in columns.items()})


def _in_blocks(packed: DataFrame) -> DataFrame:
    """Pack each list anew, in blocks of about ``BLOCK_VECTORS``, however many tasks found parts of it."""
    path = fresh_path(packed.sparkSession, "vector-lists")
    packed.write.parquet(path)
    parts = packed.sparkSession.read.parquet(path)
    blocks = parts.groupBy("list").agg(F.ceil(F.sum(F.octet_length("keys")) / (8 * BLOCK_VECTORS)).alias("blocks"))
    dealt = parts.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("keys"), F.col("blocks")))
    return dealt.drop("blocks").groupBy("list", "block").applyInArrow(_joined, _PACKED)


def _scan_units(index: Index, k: int, kind: str):
    size = len(index.rotation) - 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                array = lambda name, of: np.frombuffer(batch.column(name)[row].as_buffer(), of)
                keys, query_keys = array("keys", np.int64), array("query_keys", np.int64)
                vectors, queries = array("vectors", kind).reshape(-1, size), array("query_vectors", kind).reshape(-1, size)
                # one more than asked for, as a query may find itself
                for query, candidate, scores in closest(index, queries, array("query_bounds", np.float64), vectors, k + 1):
                    yield pa.record_batch({"query_key": query_keys[query], "key": keys[candidate], "score": scores})

    return search


def nearest(rows: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    ``rows`` has ``vec_id`` and ``embedding`` (numbers); rows where the condition ``is_query``
    holds are searched for among all others. Nearest come first, ties go to the smaller
    ``vec_id``, and a query with fewer candidates gets them all. Rows without an id and vectors that
    are NULL, zero, hold NULL or non-finite components or differ from the usual length take no
    part. A repeated row is a row of its own, so it can be a neighbour of its copy.
    """
    spark = rows.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    single = rows.schema["embedding"].dataType.simpleString() == "array<float>"
    number, kind = ("float", "<f4") if single else ("double", "<f8")
    valid = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{number}>").alias("embedding"), is_query.alias("is_query")
    ).where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    shapes = valid.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))).alias("longest")
    )
    usual = shapes.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], schema)
    keyed = valid.where(F.size("embedding") == usual["size"]).withColumn("key", F.xxhash64("embedding"))
    lists = max(1, min(MOST_LISTS, round(math.sqrt(usual["n"]) / 8)))
    # of equal vectors, only the k + 1 smallest ids can be among the k nearest of another row
    by_id = Window.partitionBy("key").orderBy("vec_id")
    holders = keyed.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    vectors = holders.where("place = 1").select("key", "embedding")
    sample = [r.embedding for r in vectors.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_VECTORS).select("embedding").collect()]
    index = build_index(np.array(sample, dtype=np.float64), usual["longest"], lists)

    asked = keyed.where("is_query").select("key", "vec_id", "embedding")
    stored = _in_blocks(vectors.mapInArrow(_listed(index, k, False, kind), _PACKED)).drop("bounds")
    asked_once = asked.dropDuplicates(["key"]).select("key", "embedding")
    queries = _in_blocks(asked_once.mapInArrow(_listed(index, k, True, kind), _PACKED))
    units = stored.join(queries.toDF("list", "query_keys", "query_vectors", "query_bounds"), "list").drop("list")
    lean = replace(index, sample=index.sample[:0])
    found = units.mapInArrow(_scan_units(lean, k, kind), "query_key long, key long, score double")

    ids = holders.groupBy("key").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    best = Window.partitionBy("query_key").orderBy(F.desc("score"), F.col("ids")[0])
    groups = (
        found.join(ids, "key")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k + 1)
        .groupBy("query_key")
        .agg(F.collect_list(F.struct("score", "ids")).alias("groups"))
        .select(
            F.col("query_key").alias("key"),
            F.slice(
                F.array_sort(
                    F.flatten(F.transform("groups", lambda g: F.transform(g["ids"], lambda i: F.struct((-g["score"]).alias("away"), i.alias("vec_id")))))
                ),
                1,
                k * (k + 1) + k + 1,
            ).alias("others"),
        )
    )
    own = F.array_position(F.transform("others", lambda o: o["vec_id"]), F.col("query_id")).cast("int")
    return (
        asked.select("key", F.col("vec_id").alias("query_id"))
        .join(groups, "key")
        .withColumn("own", own)
        .withColumn("others", F.slice(F.filter("others", lambda o, i: i + 1 != F.col("own")), 1, k))
        .select("query_id", F.posexplode("others").alias("rank", "other"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("other.vec_id").alias("vec_id"), (-F.col("other.away")).alias("score"))
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of every twentieth vector: :func:`nearest` over the ``embeddings`` table."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
