"""Approximate nearest neighbours by cross-polytope hashing with several probes per table.

A hash rotates a unit vector at random and names the signed axis nearest to it. The rotation is
three rounds of random signs and a Hadamard transform, so it costs ``d log d``. Several hashes in
a row give a bucket number with as many bits as the table needs for buckets of a bounded size.
A query looks into the buckets whose axes lie nearest to it, and every vector found there is
compared exactly.

How many buckets a query has to look into depends on the data: few if neighbours are close, many
if the vectors are nearly random. The index therefore finds the true neighbours of a bounded
sample of queries in one scan, and probes as many buckets as it takes to reach the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

from supplywatch.llm import texts  # noqa: F401  ships this package to the executors
from supplywatch.session import materialize

TABLES = 4
#: Vectors in an average bucket.
BUCKET_ROWS = 1024
#: Most vectors, and most queries, that one task compares at a time.
BLOCK_ROWS = 4096
#: Queries whose true neighbours decide how many buckets are probed, and the recall to reach on them.
SAMPLE, RECALL = 256, 0.95
#: How many times as many buckets a query has looked into after each further pass, at most.
WIDENING = 8

RESULT = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])


@dataclass
class CrossPolytope:
    """``tables`` independent hashes of ``bits`` bits for vectors with ``dim`` components."""

    dim: int
    bits: int
    tables: int = TABLES
    seed: int = 11
    parts: list[int] = field(init=False)

    def __post_init__(self):
        self.width = 1 << max(1, (self.dim - 1).bit_length())
        most = self.width.bit_length()  # an axis and its sign
        self.parts = [min(most, self.bits - b) for b in range(0, self.bits, most)]
        self.signs = np.random.default_rng(self.seed).choice(
            np.array([-1.0, 1.0]), (self.tables, len(self.parts), 3, self.width)
        )

    def closeness(self, vectors: np.ndarray, table: int, part: int) -> np.ndarray:
        """Inner products of unit vectors with the signed axes of one hash, rotated at random."""
        rows = np.zeros((len(vectors), self.width))
        rows[:, : self.dim] = vectors
        for signs in self.signs[table, part]:
            rows = _hadamard(rows * signs)
        axes = rows[:, : 1 << (self.parts[part] - 1)]
        return np.concatenate([axes, -axes], axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every vector in every table; buckets of different tables have different numbers."""
        out = np.zeros((len(vectors), self.tables), dtype=np.int64)
        for table in range(self.tables):
            out[:, table] = table
            for part, bits in enumerate(self.parts):
                out[:, table] = (out[:, table] << bits) + self.closeness(vectors, table, part).argmax(axis=1)
        return out

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` likeliest buckets of every vector in every table, likeliest first.

        The likelihood falls with the squared distances by which the axes miss the nearest one.
        """
        out = []
        for table in range(self.tables):
            codes = np.full((len(vectors), 1), table, dtype=np.int64)
            missed = np.zeros((len(vectors), 1))
            for part, bits in enumerate(self.parts):
                near = self.closeness(vectors, table, part)
                gap = (near.max(axis=1, keepdims=True) - near) ** 2
                missed = (missed[:, :, None] + gap[:, None, :]).reshape(len(vectors), -1)
                codes = ((codes[:, :, None] << bits) + np.arange(1 << bits)).reshape(len(vectors), -1)
                best = np.argsort(missed, axis=1, kind="stable")[:, :count]
                codes, missed = np.take_along_axis(codes, best, 1), np.take_along_axis(missed, best, 1)
            out.append(codes)
        return np.stack(out, axis=1)


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of every row."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _best(
    queries: np.ndarray, vectors: np.ndarray, members: pa.Array, k: int, least: np.ndarray | float = -np.inf
) -> tuple[np.ndarray, ...]:
    """Query number, vector number, id and score of the ``k`` best ids of every query that score ``least`` or more.

    The matrix product only preselects. Scores are then summed in one fixed order, so that a pair
    has the same score in every block, and ties go to the smaller id.
    """
    rough = queries @ vectors.T
    floor = np.partition(rough, max(0, len(vectors) - k), axis=1)[:, max(0, len(vectors) - k)]
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    least = np.broadcast_to(least, len(queries))
    q, v = np.nonzero(rough >= (np.maximum(floor, least) - slack)[:, None])
    score = (queries[q] * vectors[v]).sum(axis=1)
    q, v, score = (x[score >= least[q]] for x in (q, v, score))
    ids, first = members.flatten().to_numpy(), np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
    copies = np.diff(first)[v]
    within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    pair = np.repeat(np.arange(len(q)), copies)
    ids = ids[first[v[pair]] + within]
    order = np.lexsort((ids, -score[pair], q[pair]))
    pair, ids = pair[order], ids[order]
    rank = np.arange(len(pair)) - np.searchsorted(q[pair], q[pair])
    pair, ids = pair[rank < k], ids[rank < k]
    return q[pair], v[pair], ids, score[pair]


def usable_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``vec`` of all rows with an id and a finite vector that is not zero."""
    kind = rows.schema[vector].dataType
    single = isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)
    vec = F.col(vector).cast("array<float>" if single else "array<double>")
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), vec.alias("vec"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vec", lambda x: x != 0))


def _top(found: DataFrame, query: str, k: int) -> DataFrame:
    """The ``k`` best rows of every query with their ``rank``; rows found several times count once."""
    order = Window.partitionBy(query).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct()


def _probes_needed(vectors: DataFrame, queries: DataFrame, index: CrossPolytope, k: int, recall: float) -> int:
    """Buckets to probe in every table for ``recall`` on a sample of ``SAMPLE`` queries, compared with all vectors."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not sample:
        return 1
    ids, asked = np.array([r.id for r in sample]), np.array([r.vec for r in sample], dtype=np.float64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                q, v, found, score = _best(asked, _matrix(batch.column("vec")), batch.column("ids"), k + 1)
                codes = batch.column("codes").take(pa.array(v))
                columns = [pa.array(q), pa.array(found), pa.array(score), codes]
                yield pa.RecordBatch.from_arrays(columns, ["q", "id", "score", "codes"])

    found = vectors.mapInArrow(scan, "q long, id long, score double, codes array<long>")
    own = F.element_at(F.array(*map(F.lit, ids.tolist())), F.col("q").cast("int") + 1)
    true = _top(found.where(F.col("id") != own), "q", k).select("q", "codes").collect()
    if not true:
        return 1
    order = index.probes(_unit(asked), 1 << index.bits)
    codes = np.array([r.codes for r in true])
    hits = order[[r.q for r in true]] == codes[:, :, None]
    ranks = np.sort(hits.argmax(axis=2).min(axis=1))
    return int(ranks[min(len(ranks) - 1, int(np.ceil(recall * len(ranks))))]) + 1


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector: str = "embedding",
    bucket_rows: int = BUCKET_ROWS,
    recall: float = RECALL,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first and ties to the
    smaller id. A row is never its own neighbour: ids are compared, so both tables may be the same.
    A query with fewer than ``k`` results looks into twice as many buckets, until it has ``k`` or has
    seen all rows.

    Rows without an id or a vector, with a zero vector or with a component that is null or not
    finite take no part. Shorter vectors count as filled up with zeros. A repeated row counts once.
    Equal vectors are compared once, for the ``k + 1`` smallest of their ids, which are all that any
    result can hold. If an id has several vectors, its queries are answered together.
    Empty tables give an empty result.

    Vectors are stored once with their buckets and then sent to one task per bucket and table; a
    bucket with more than ``BLOCK_ROWS`` vectors or queries is cut into blocks that meet pairwise.
    """
    candidates, queries = usable_vectors(vectors, id_column, vector), usable_vectors(queries, id_column, vector)
    longest = lambda rows: rows.agg(F.max(F.size("vec"))).first()[0] or 1
    dim = max(longest(candidates), longest(queries))
    filled = F.concat("vec", F.array_repeat(F.lit(0.0), F.lit(dim) - F.size("vec")).cast(candidates.schema["vec"].dataType))
    copies = candidates.withColumn("vec", filled).withColumn(
        "copy", F.dense_rank().over(Window.partitionBy("vec").orderBy("id"))
    )
    distinct = copies.where(F.col("copy") <= k + 1).groupBy("vec").agg(F.collect_set("id").alias("ids"))
    distinct = materialize(distinct, "distinct-vectors")
    bits = max(0, int(np.ceil(np.log2(max(1, distinct.count()) / bucket_rows))))
    index = CrossPolytope(dim, bits, TABLES if bits else 1)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = pa.array(list(index.codes(_unit(_matrix(batch.column("vec"))))), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, "codes"])

    element = distinct.schema["vec"].dataType.simpleString()
    indexed = materialize(distinct.mapInArrow(hashed, f"vec {element}, ids array<long>, codes array<long>"), "vector-index")
    queries = queries.withColumn("vec", filled).distinct()
    probes = _probes_needed(indexed, queries, index, k, recall)

    complete = []
    while True:
        found = materialize(_search(indexed, queries, index, probes, k), "neighbours")
        if probes == 1 << bits:
            break
        full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        short = materialize(queries.join(full, "id", "left_anti"), "vector-queries")
        if short.isEmpty():
            break
        complete.append(found.join(full, F.col("query_id") == F.col("id"), "left_semi"))
        queries, probes = short, min(2 * probes, 1 << bits)
    for part in complete:
        found = found.unionByName(part)
    return found.select("query_id", F.col("rank").cast("int"), F.col("id").alias("vec_id"), "score")


def _passes(probes: int) -> list[int]:
    """How many buckets of every table a query has looked into after each pass."""
    passes = [probes]
    while passes[0] > WIDENING // 2:
        passes.insert(0, -(-passes[0] // WIDENING))
    return passes


def _search(indexed: DataFrame, queries: DataFrame, index: CrossPolytope, probes: int, k: int) -> DataFrame:
    """The ``k`` best ids of every query in its ``probes`` likeliest buckets of every table.

    The likeliest buckets come first. Later passes only return what is no worse than the ``k`` best so far, so
    the rows found per query hardly grow with the number of buckets.
    """
    found, seen = None, 0
    for upto in _passes(probes):
        if found is None:
            asked = queries.withColumn("least", F.lit(float("-inf")))
        else:
            found = materialize(found, "neighbours")
            least = found.where(F.col("rank") == k).groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("least"))
            asked = queries.join(least, "id", "left").fillna(float("-inf"), ["least"])
        more = _compare(indexed, asked, index, seen, upto, k)
        found = _top(more if found is None else more.unionByName(found.drop("rank")), "query_id", k)
        seen = upto
    return found


def _compare(indexed: DataFrame, queries: DataFrame, index: CrossPolytope, seen: int, upto: int, k: int) -> DataFrame:
    """The best ids of every query in each of its buckets after the ``seen`` likeliest and up to ``upto``."""

    def probing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, (1 << 22) // (upto << max(index.parts, default=0)))
        for batch in batches:
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                codes = index.probes(_unit(_matrix(part.column("vec"))), upto)[:, :, seen:].reshape(part.num_rows, -1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(codes), pa.list_(pa.int64()))], [*part.schema.names, "codes"]
                )

    element = queries.schema["vec"].dataType.simpleString()
    asked = queries.select("id", "vec", "least").mapInArrow(probing, f"id long, vec {element}, least double, codes array<long>")
    left, right = _blocks(indexed.select("vec", "ids", "codes"), materialize(asked, "vector-queries"))

    def compare(found: pa.Table, wanted: pa.Table) -> pa.Table:
        if not found.num_rows or not wanted.num_rows:
            return pa.table([pa.array([], kind) for kind in RESULT.types], RESULT)
        members, least = found.column("ids").combine_chunks(), wanted.column("least").to_numpy()
        q, _, ids, score = _best(_matrix(wanted.column("vec")), _matrix(found.column("vec")), members, k + 1, least)
        return pa.table([wanted.column("id").to_numpy()[q], ids, score], RESULT)

    keys = ["bucket", "vector_block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, id long, score double")
    return found.where("id <> query_id")


def _blocks(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a row per bucket, cut into blocks where a bucket is large.

    Every block of vectors meets every block of queries of its bucket exactly once.
    """
    vectors, queries = (rows.withColumn("bucket", F.explode("codes")).drop("codes") for rows in (vectors, queries))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    sizes = blocks(vectors, "vector_blocks").join(blocks(queries, "query_blocks"), "bucket")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    part = lambda key, count: F.pmod(F.xxhash64(key), F.col(count))
    return (
        vectors.join(sizes, "bucket").select("bucket", part("ids", "vector_blocks").alias("vector_block"), each("query_blocks").alias("query_block"), "vec", "ids"),
        queries.join(sizes, "bucket").select("bucket", each("vector_blocks").alias("vector_block"), part("id", "query_blocks").alias("query_block"), "vec", "id", "least"),
    )


def every_twentieth_row(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose ``vec_id`` is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
