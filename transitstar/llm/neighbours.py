"""Nearest vectors by inner product, with multiprobe locality-sensitive hashing.

Vectors are dealt into shards of bounded size and similar lengths. Each shard hashes its vectors into
several tables of buckets by p-stable projections. A query visits, in each table, its own
bucket and then perturbed ones, those first whose edges lie nearest to the query's
projections, until the wanted share of the success probability is covered and enough vectors are met. The tables'
candidates are merged and ranked by their exact inner products; the shards' answers are
merged last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitstar.llm.scratch import stored

SHARD_ROWS, QUERY_ROWS = 8192, 1024
TABLES, PROJECTIONS, WIDTH = 4, 10, 1.2
#: Buckets are visited while the likelihood of a neighbour there stays above this share of the best.
LEAST_LIKELY = 0.06
#: Expected distance of a neighbour, as a share of the vectors' length.
REACH = 1.1

ANSWERS = "query_id bigint, vec_id bigint, score double"


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row-wise inner products, summed in the order of the components, so that equal vectors score alike."""
    total = np.zeros(len(queries))
    for k in range(queries.shape[1]):
        total += queries[:, k] * vectors[:, k]
    return total


class HashTables:
    """Buckets of one shard's distinct vectors."""

    def __init__(self, vectors: np.ndarray, radius: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.radius = radius
        self.planes = rng.standard_normal((TABLES, vectors.shape[1] + 1, PROJECTIONS))
        self.shifts = rng.uniform(0, WIDTH * radius, (TABLES, PROJECTIONS))
        self.buckets = []
        spots = self._project(vectors)
        for table in range(TABLES):
            cells, member = np.unique(np.floor(spots[table] / (WIDTH * radius)), axis=0, return_inverse=True)
            slabs = np.arange(cells.min(), cells.max() + 1)
            picks = (cells[:, :, None] == slabs).reshape(len(cells), -1).astype(np.float32)
            self.buckets.append((slabs, picks, np.argsort(member.ravel(), kind="stable"), np.bincount(member.ravel())))

    def _project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Projections after one more component that makes all indexed vectors equally long.

        The nearest of those by distance have the largest inner products.
        """
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.planes + self.shifts[:, None]

    def candidates(self, queries: np.ndarray, count: int, least: int) -> np.ndarray:
        """Which of ``count`` vectors each query meets in the buckets that it visits: ``least`` or more, or all."""
        lengths = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        spots = self._project(queries / lengths * self.radius, query=True)
        limit = -2 * math.log(LEAST_LIKELY) * REACH**2
        met = self._met(spots, count, limit)
        short = np.flatnonzero(met.sum(axis=1) < min(least, count))
        while short.size:
            limit *= 1.5
            met[short] = self._met(spots[:, short], count, limit)
            short = short[met[short].sum(axis=1) < min(least, count)]
        return met

    def _met(self, spots: np.ndarray, count: int, limit: float) -> np.ndarray:
        """Which vectors lie in buckets up to that squared distance, in radii."""
        met = np.zeros((spots.shape[1], count), bool)
        for spot, (slabs, picks, order, sizes) in zip(spots, self.buckets, strict=True):
            # A bucket is a slab of each projection; its distance adds up from theirs.
            low = slabs * WIDTH - spot[:, :, None] / self.radius
            away = np.maximum(np.maximum(low, -low - WIDTH), 0) ** 2
            near = away.reshape(len(spot), -1).astype(np.float32) @ picks.T <= limit
            met[:, order] |= np.repeat(near, sizes, axis=1)
        return met


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, top: int) -> Iterator[tuple]:
    """Each query's best candidates in one shard.

    Of equal vectors only the smallest ids can be among the nearest, so each
    distinct vector is compared once and stands for its first ``top + 1`` rows.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, member = np.unique(vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
    grouped, starts = np.argsort(member, kind="stable"), np.cumsum([0, *np.bincount(member)])
    distinct = vectors[first]
    radius = max(np.linalg.norm(distinct, axis=1).max(), 1e-300)
    met = HashTables(distinct, radius).candidates(queries, len(distinct), top + 1)
    rough = np.where(met, queries @ distinct.T, -np.inf)
    take = min(top + 1, rough.shape[1])
    least = -np.partition(-rough, take - 1, axis=1)[:, take - 1]
    slack = 1e-9 * radius * np.linalg.norm(queries, axis=1)
    for q in range(len(queries)):
        found = np.flatnonzero((rough[q] >= least[q] - slack[q]) & met[q])
        scores = exact_scores(np.repeat(queries[q : q + 1], len(found), axis=0), distinct[found])
        rows = [grouped[starts[k] : starts[k + 1]][: top + 1] for k in found]
        if not rows:
            continue
        who, value = ids[np.concatenate(rows)], np.repeat(scores, [len(r) for r in rows])
        other = who != query_ids[q]
        best = np.lexsort((who[other], -value[other]))[:top]
        yield np.full(len(best), query_ids[q]), who[other][best], value[other][best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``top`` largest inner products found for each query.

    Both tables have ``vec_id`` and ``embedding``. A vector's own id is never its neighbour. Ties
    go to the smaller id; repeated rows of the same id and vector count once. Vectors that are null, zero, empty or
    hold a null or non-finite component take no part, nor do those of another length than
    most. Other columns are ignored. Empty tables give no rows.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        found = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            "vec_id is not null and exists(embedding, x -> x != 0)"
            " and forall(embedding, x -> x is not null and x = x and abs(x) < double('infinity'))"
        )
        return found.dropDuplicates(["vec_id", "embedding"])

    index = stored(usable(vectors), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    # Lengths within a factor of two share a band; those about 1 do.
    band = F.coalesce(F.floor(F.log2(norm) + 0.5), F.lit(-2000))
    sizes = index.groupBy(F.size("embedding").alias("dims"), band.alias("band")).count().collect()
    if not sizes:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = Counter()
    for r in sizes:
        rows[r.dims] += r["count"]
    dims = min(rows, key=lambda d: (-rows[d], d))
    asked = usable(queries).where(F.size("embedding") == dims)
    parts = {r.band: math.ceil(r["count"] / SHARD_ROWS) for r in sizes if r.dims == dims}
    firsts = dict(zip(parts, accumulate(parts.values(), initial=0)))
    shards = sum(parts.values())
    of_band = lambda values: F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[band]
    shard = of_band(firsts) + F.pmod(F.xxhash64("vec_id"), of_band(parts))
    groups = math.ceil(asked.count() / QUERY_ROWS) or 1

    def dealt(df: DataFrame, key: str, number: Column, prefix: str) -> DataFrame:
        keyed = df.withColumn(key, number)
        return keyed.groupBy(key).agg(F.collect_list("vec_id").alias(f"{prefix}ids"), F.collect_list("embedding").alias(prefix))

    blocks = dealt(index.where(F.size("embedding") == dims), "shard", shard, "v")
    blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = blocks.join(dealt(asked, "part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)), "q"), "part").repartition(shards * groups, "shard", "part")

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                ids, query_ids = (np.asarray(row[c].flatten(), np.int64) for c in ("vids", "qids"))
                data, asked = (np.asarray(row[c].flatten().flatten(), np.float64).reshape(-1, dims) for c in ("v", "q"))
                found = list(_nearest(ids, data, query_ids, asked, top))
                if found:
                    columns = [np.concatenate(x) for x in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    answers = pairs.select("vids", "v", "qids", "q").mapInArrow(searched, ANSWERS).dropDuplicates(["query_id", "vec_id"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth ``vec_id``."""
    vectors = spark.read.parquet(f"{landing_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
