"""Nearest vectors by largest inner product, with one graph index per shard.

Equal vectors are indexed once, with the smallest ids that hold them.  Every shard
of distinct vectors gets its own navigable graph, written as a table row; blocks of
query vectors then search every shard, and the best of all shards are ranked with
exact inner products in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeweave.llm.graph_index import beam_search, build_graph, equal_length
from codeweave.llm.words import flat_lists
from codeweave.plans.stage import materialize

SHARD_VECTORS = 8192
QUERIES_PER_BLOCK = 2048
SEARCH_BEAM = 192


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, vector`` of the rows with an id and a finite vector that is not all zeros."""
    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return chosen.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return flat_lists(vectors).reshape(len(vectors), -1)


def build_index(vectors: DataFrame, ids_per_vector: int) -> DataFrame:
    """One row per shard: ``shard, size, vectors, ids, graph, entries`` (arrays laid end to end).

    Of equal vectors the ``ids_per_vector`` smallest ids are kept, padded with -1; a
    search for fewer neighbours never needs more.  Vectors of different lengths are
    never in one shard.
    """
    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = (
        vectors.distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= ids_per_vector)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    distinct = materialize(distinct, "distinct-vectors")
    shards = distinct.count() // SHARD_VECTORS + 1

    def index(table: pa.Table) -> pa.Table:
        points = _matrix(table.column("vector").combine_chunks())
        lists = table.column("ids").combine_chunks()
        counts = pa.compute.list_value_length(lists).to_numpy()
        ids = np.full((len(points), ids_per_vector), -1, np.int64)
        ids[np.arange(ids_per_vector) < counts[:, None]] = flat_lists(lists)
        graph, entries = build_graph(equal_length(points))
        arrays = (points.ravel(), ids.ravel(), graph.ravel().astype(np.int32), entries.astype(np.int32))
        return pa.table([table.column("shard")[:1], pa.array([points.shape[1]], pa.int32()), *(pa.array([array]) for array in arrays)],
                        names=["shard", "size", "vectors", "ids", "graph", "entries"])

    placed = distinct.withColumn("shard", F.concat_ws("-", F.size("vector"), F.pmod(F.hash("vector"), F.lit(shards))))
    built = placed.groupBy("shard").applyInArrow(
        index, "shard string, size int, vectors array<float>, ids array<long>, graph array<int>, entries array<int>")
    return materialize(built, "vector-index")


def _search_shards(neighbours: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda name: flat_lists(batch.column(name).slice(i, 1))
                size = batch.column("size")[i].as_py()
                vectors, queries = get("vectors").reshape(-1, size), _matrix(batch.column("queries").slice(i, 1).flatten())
                graph = get("graph").reshape(len(vectors) + 1, -1).astype(np.int64)
                lifted = np.column_stack([queries, np.zeros(len(queries), np.float32)])
                found, _ = beam_search(equal_length(vectors), graph, get("entries").astype(np.int64), lifted, max(SEARCH_BEAM, neighbours))
                found = found[:, :neighbours]
                exact = np.einsum("ijk,ik->ij", vectors[found].astype(np.float64), queries.astype(np.float64))
                ids = get("ids").reshape(len(vectors), -1)[found]
                scores = np.where((found[:, :, None] >= 0) & (ids >= 0), exact[:, :, None], -np.inf).reshape(len(queries), -1)
                ids = ids.reshape(len(queries), -1)
                best = np.lexsort((ids, -scores), axis=1)[:, :neighbours]
                ids, scores = np.take_along_axis(ids, best, axis=1), np.take_along_axis(scores, best, axis=1)
                keys = np.repeat(get("keys"), ids.shape[1])
                kept = np.isfinite(scores.ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[kept]), pa.array(ids.ravel()[kept]), pa.array(scores.ravel()[kept])], ["key", "vec_id", "score"])
    return rows


def search(index: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest indexed vectors of each query, its own id left out.

    ``queries`` has ``id, vector``; ``index`` must keep ``neighbours + 1`` ids per vector.
    Equal query vectors are searched once.  Ties go to the smaller id.
    """
    keyed = queries.distinct().withColumn("key", F.xxhash64("vector"))
    distinct = keyed.select("key", "vector").dropDuplicates(["key"])
    blocks = distinct.count() // QUERIES_PER_BLOCK + 1
    grouped = (
        distinct.groupBy(F.size("vector").alias("size"), F.pmod("key", F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("key", "vector")).alias("rows"))
        .select("size", "block", F.col("rows.key").alias("keys"), F.col("rows.vector").alias("queries"))
    )
    # One task for each shard and block of queries.
    searches = index.join(grouped, "size").repartition(max(1, index.count() * blocks), "shard", "block")
    hits = searches.mapInArrow(_search_shards(neighbours + 1), "key long, vec_id long, score double")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    nearest = hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours + 1)
    lists = nearest.groupBy("key").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("cost"), "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda hit: hit["vec_id"] != F.col("id")), 1, neighbours)
    return (
        keyed.select("id", "key").join(lists, "key").select("id", F.posexplode(others).alias("at", "hit"))
        .select(F.col("id").alias("query_id"), (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score"))
    )


def neighbour_report(embeddings: DataFrame, neighbours: int = 20, every: int = 20) -> DataFrame:
    """The nearest vectors of every row whose id is divisible by ``every``, among all other rows."""
    vectors = usable_vectors(embeddings)
    return search(build_index(vectors, neighbours + 1), vectors.where(F.col("id") % every == 0), neighbours)
