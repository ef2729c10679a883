"""Exact search for the vectors with the largest inner products, by a dense scan of their digits, the largest first."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .groups import corpus_table, per_group

#: Most vectors that one task indexes, and most queries that it answers over them.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048
#: Queries that a task answers at a time.
QUERIES_AT_ONCE = 256
#: Quantised values in a segment.
LEVELS = 16


class ImpactIndex:
    """A block of integer vectors as dense segments of falling impact, each with one digit of every value.

    Each value is the least one of its dimension plus a few large steps, some smaller steps and so on down to ones. A
    segment holds the numbers of steps of one size, 0 to LEVELS - 1, of all rows and dimensions.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(axis=0)
        left = vectors - self.low
        step = int(left.max()) // LEVELS + 1
        self.segments = [(step, (left // step).astype(np.float64).T)]
        while step > 1:
            left %= step
            step = (step - 1) // LEVELS + 1
            self.segments.append((step, (left // step).astype(np.float64).T))

    def search(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, the rows that may be among the k best, ties included, and their exact scores.

        Segments add to all scores by descending impact. What later segments can still add to a score lies between two
        bounds, so a row whose best possible score is under the k-th of the least possible ones is out. A query ends
        once few rows are left, or with the last segment, and those rows are scored exactly.
        """
        rows = len(self.vectors)
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.arange(0), np.arange(0))] * len(queries)
        waiting = np.arange(len(queries))
        scores = np.repeat((queries @ self.low).astype(np.float64)[:, None], rows, axis=1)
        for step, numbers in self.segments:
            scores += (queries[waiting] * step).astype(np.float64) @ numbers
            to_come = np.abs(queries[waiting]).sum(axis=1) * (step - 1)  # between the least and the most of the rest
            bound = np.partition(scores, -k, axis=1)[:, -k] - to_come if rows > k else np.full(len(waiting), -np.inf)
            possible = scores >= bound[:, None]
            ends = (possible.sum(axis=1) <= max(8 * k, rows // 32)) | (step == 1)
            for i in np.flatnonzero(ends):
                places = np.flatnonzero(possible[i])
                found[waiting[i]] = places, self.vectors[places] @ queries[waiting[i]]
            waiting, scores = waiting[~ends], scores[~ends]
            if not len(waiting):
                break
        return found


def _answers(k: int):
    def work(table: pa.Table, a: int, b: int) -> pa.RecordBatch | None:
        part = table.slice(a, b - a).combine_chunks()
        is_query = part["is_query"].to_numpy()
        ids = part["id"].to_numpy()
        vectors = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        rows = np.flatnonzero(~is_query)
        if not len(rows) or len(rows) == len(ids):
            return None
        rows = rows[np.argsort(ids[rows], kind="stable")]
        index, row_ids, found = ImpactIndex(vectors[rows]), ids[rows], []
        asked = np.flatnonzero(is_query)
        for at in range(0, len(asked), QUERIES_AT_ONCE):
            some = asked[at : at + QUERIES_AT_ONCE]
            own = np.searchsorted(row_ids, ids[some], "right") - np.searchsorted(row_ids, ids[some])
            for q, (near, scores) in zip(ids[some], index.search(vectors[some], k + int(own.max()))):
                others = row_ids[near] != q
                near, scores = near[others], scores[others]
                best = np.lexsort((near, -scores))[:k]
                found.append((np.full(len(best), q), row_ids[near[best]], scores[best]))
        return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "id", "score"])
    return work


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                vector_column: str = "vector") -> DataFrame:
    """The k vectors with the largest inner products with each query: query_id, rank (from 1), id, score.

    Vectors are arrays of integers. Null ones, those with null parts, without an id or of another length than most take no
    part. Ties go to the smaller id, and rows with a query's own id are no candidates. Rows that share an id are candidates
    of their own; of queries that share one, the smallest vector asks. With fewer candidates, all are returned; without any,
    the query is left out.

    Rows and queries meet in blocks of a bounded size, each block of queries with each block of rows. A task indexes
    its rows and returns its k best for each query; the best of those are the answer.
    """
    def dealt(df: DataFrame, size: int, is_query: bool) -> tuple[DataFrame, int]:
        blocks = -(-df.count() // size) or 1
        return df.select("id", "vector", F.pmod(F.xxhash64("id", F.lit(is_query)), F.lit(blocks)).alias("block"),
                         F.lit(is_query).alias("is_query")), blocks

    def usable(df: DataFrame) -> DataFrame:
        whole = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
        return whole.where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")

    vectors, queries = usable(vectors), usable(queries)
    length = usual_length(vectors)
    rows, row_blocks = dealt(vectors.where(F.size("vector") == length), BLOCK_ROWS, False)
    asked, query_blocks = dealt(queries.where(F.size("vector") == length).groupBy("id").agg(F.min("vector").alias("vector")),
                                BLOCK_QUERIES, True)

    def meeting(df: DataFrame, blocks: int) -> DataFrame:
        return df.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    cells = (meeting(rows, query_blocks).withColumn("cell", F.col("other") * row_blocks + F.col("block"))
             .unionAll(meeting(asked, row_blocks).withColumn("cell", F.col("block") * row_blocks + F.col("other"))))
    found = per_group(cells.drop("block", "other"), "cell", _answers(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def usual_length(vectors: DataFrame) -> int:
    """The length that most vectors (column vector) have; of equally frequent ones the smallest, 0 without vectors."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    first = lengths.orderBy(F.desc("n"), "length").first()
    return first["length"] if first else 0


def whole_embeddings(rows: DataFrame) -> DataFrame:
    """The embeddings in whole 256ths, in column vector; those that are null or hold null or non-finite parts are left out."""
    part = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("embedding").isNotNull() & usable).withColumn("vector", F.transform(
        part, lambda x: F.floor(x * 256))).drop("embedding")


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The nearest embeddings of every 50th one, by the inner product of their parts in whole 256ths."""
    whole = whole_embeddings(corpus_table(spark, data_dir, "embeddings"))
    found = top_vectors(whole, whole.where(F.col("vec_id") % every == 0), k)
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")
