"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import components, corpus_table, per_group, written
from .wordhash import NON_SPACE, mix, runs, shingle_sets, words_of

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Two documents are linked when they share at least this part of the union of their shingles, in hundredths.
LEAST_PERCENT = 75
#: Bands of four 16-bit registers. A pair at the threshold misses all bands with a probability of about 5 in a million.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
#: SetSketch parameters: ratio of neighbouring register values, rate of the exponential draws, largest value.
BASE, RATE, LARGEST = 1.001, 20.0, 65535
#: Pairs whose estimate lies under this are not confirmed: over six standard errors under the threshold.
LEAST_ESTIMATE = 0.50
#: Most rows of one group in one task.
GROUP_ROWS = 4096

_FACTORS = np.random.Generator(np.random.PCG64(128)).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets: exponentially spaced levels of the smallest of the set's random draws.

    The registers of a union are the larger ones of its parts. Set i holds shingles first[i] to first[i + 1] - 1.
    """
    least = np.empty((len(first) - 1, REGISTERS), dtype=np.uint64)
    at = 0
    while at < len(first) - 1:  # some thousand shingles at a time stay in the processor's cache
        to = max(at + 1, int(np.searchsorted(first, first[at] + 16384, side="right")) - 1)
        part, begins = shingles[first[at] : first[to]], first[at:to] - first[at]
        drawn = np.empty_like(part)
        for i, factor in enumerate(_FACTORS):
            np.multiply(part, factor, out=drawn)
            least[at:to, i] = np.minimum.reduceat(drawn, begins)
        at = to
    draw = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(draw) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def likely_similar(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray,
                   least: float = LEAST_ESTIMATE) -> np.ndarray:
    """Whether the maximum-likelihood estimate of the similarity of one set with others reaches a value.

    The likelihood is that of the numbers of larger, smaller and equal registers, given the sizes of both sets. It is
    concave in the similarity, so the estimate reaches the value where the likelihood still rises there.
    """
    larger, smaller = (others < one).sum(axis=1), (others > one).sum(axis=1)
    equal = REGISTERS - larger - smaller
    share = size / (size + sizes)
    step, log_base = (BASE - 1) / BASE, np.log(BASE)
    a, b = share - (1 - share) * least, 1 - share - share * least
    possible = (a > 0) & (b > 0)  # else one set is too small for this similarity
    a, b = np.where(possible, a, 0.25), np.where(possible, b, 0.25)
    p, q = -np.log1p(-a * step) / log_base, -np.log1p(-b * step) / log_base
    dp, dq = -(1 - share) * step / (1 - a * step) / log_base, -share * step / (1 - b * step) / log_base
    return possible & (larger * dp / p + smaller * dq / q - equal * (dp + dq) / (1 - p - q) >= 0)


def _set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, from the sums of two hashes of its shingles."""
    sums = np.zeros((2, len(shingles) + 1), dtype=np.uint64)
    np.cumsum(shingles, out=sums[0, 1:])
    np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
    a, b = sums[:, first[1:]] - sums[:, first[:-1]]
    return mix(a + mix(b)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, name and registers of each text's shingle set."""
    for batch in batches:
        for at, data, offsets in runs(batch.column("text")):
            shingles, first = shingle_sets(words_of(data, offsets, NON_SPACE), SHINGLE_WORDS)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            bands = np.zeros((len(sizes), BANDS), dtype=np.int64)
            if len(full):
                bands[full] = registers(shingles, np.r_[first[full], len(shingles)]).view(np.int64)
            yield pa.record_batch({
                "id": batch.column("id").slice(at, len(sizes)),
                "size": pa.array(sizes, pa.int64()),
                "set_id": pa.array(_set_ids(shingles, first), mask=sizes == 0),
                "bands": pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, bands.ravel()),
            })


def _likely_links(table: pa.Table, a: int, b: int) -> pa.RecordBatch | None:
    """Links that connect all rows of a bucket between which a chain of likely similar pairs runs."""
    sizes = table["size"].to_numpy()[a:b]
    values = np.asarray(table["bands"].chunk(0).slice(a, b - a).flatten()).view(np.uint16).reshape(b - a, REGISTERS)
    def similar(i, rest):
        return likely_similar(values[i], sizes[i], values[rest], sizes[rest])
    return _link_batch(table["set_id"].to_numpy()[a:b], *_spanning(b - a, similar))


def _spanning(n: int, similar) -> tuple[list[int], list[int]]:
    """Pairs that connect 0 to n - 1 as all similar pairs would: a search that asks only about rows not yet reached."""
    rest, one, other = np.arange(n), [], []
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            i = waiting.pop()
            found = similar(i, rest)
            if found.any():
                reached = rest[found].tolist()
                one += [i] * len(reached)
                other += reached
                waiting += reached
                rest = rest[~found]
    return one, other


def _link_batch(ids: np.ndarray, one: list[int], other: list[int]) -> pa.RecordBatch | None:
    return pa.record_batch({"a": ids[one], "b": ids[other]}) if one else None


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text; only of the text that the set is named for, should several share an id."""
    for batch in batches:
        for at, data, offsets in runs(batch.column("text")):
            shingles, first = shingle_sets(words_of(data, offsets, NON_SPACE), SHINGLE_WORDS)
            n = len(first) - 1
            found = pa.record_batch({
                "set_id": batch.column("set_id").slice(at, n),
                "family": batch.column("family").slice(at, n),
                "shingles": pa.ListArray.from_arrays(first.astype(np.int32), shingles.view(np.int64)),
            })
            yield found.filter(pa.array(_set_ids(shingles, first) == found.column("set_id").to_numpy()))


def _exact_links(table: pa.Table, a: int, b: int) -> pa.RecordBatch | None:
    """Links that connect all rows of a group between which a chain of pairs over the threshold runs."""
    column = table["shingles"].chunk(0).slice(a, b - a)
    first = np.asarray(column.offsets)
    first = (first - first[0]).astype(np.int64)
    sizes = np.diff(first)
    values, places = np.unique(np.asarray(column.flatten()), return_inverse=True)
    marked = np.zeros(len(values), dtype=np.int64)

    def similar(i, rest):
        marked[:] = 0
        marked[places[first[i] : first[i + 1]]] = 1
        near = (100 * np.minimum(sizes[i], sizes[rest]) >= LEAST_PERCENT * np.maximum(sizes[i], sizes[rest]))
        shared = np.zeros(len(rest), dtype=np.int64)
        if near.sum() * 4 < len(sizes):
            for k in np.flatnonzero(near):
                shared[k] = marked[places[first[rest[k]] : first[rest[k] + 1]]].sum()
        else:
            shared = np.add.reduceat(marked[places], first[:-1])[rest]
        return near & (100 * shared >= LEAST_PERCENT * (sizes[i] + sizes[rest] - shared))
    return _link_batch(table["set_id"].to_numpy()[a:b], *_spanning(b - a, similar))


def similar_links(sets: DataFrame) -> DataFrame:
    """Exact links (a, b) within families of any size, from rows of family, set_id and shingles.

    A family is dealt into parts of a bounded size, each with one common member, the family's head, so that the parts
    of a large group of near copies join up through it. What the head doesn't reach in a large family then meets
    every part, again in groups of a bounded size.
    """
    sizes = sets.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("head"))
    sizes = sizes.withColumn("parts", F.ceil(F.col("n") / GROUP_ROWS))
    dealt = written(sets.join(sizes, "family").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")), "families")
    parts = F.when(F.col("set_id") == F.col("head"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    cells = dealt.select("set_id", "shingles", "family", F.explode(F.coalesce(parts, F.array("part"))).alias("part"))
    schema = "a long, b long"
    links = per_group(cells.select(F.xxhash64("family", "part").alias("cell"), "set_id", "shingles"), "cell",
                      _exact_links, schema)
    large = dealt.where("parts > 1")
    if large.isEmpty():
        return links
    links = written(links, "links")
    reached = components(links, "components").withColumnRenamed("node", "set_id")
    large = large.join(reached, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    heads = large.where("set_id = head").select("family", F.col("component").alias("main"))
    large = large.join(heads, "family")
    apart = large.where("component <> main")
    chunks = apart.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("chunks"))
    def every(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = apart.join(chunks, "family").withColumn("chunk", F.pmod(F.xxhash64("set_id", F.lit(1)), "chunks"))
    left = left.withColumn("part", every("parts"))
    right = large.join(chunks, "family").withColumn("chunk", every("chunks"))
    cells = left.select("family", "chunk", "part", "set_id", "shingles").unionAll(
        right.select("family", "chunk", "part", "set_id", "shingles"))
    return links.unionAll(per_group(
        cells.select(F.xxhash64("family", "chunk", "part").alias("cell"), "set_id", "shingles"), "cell",
        _exact_links, schema))


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near copies of each document: doc_id, n_shingles, component_id, kept.

    ASCII letters are lower-cased and words are runs of anything but white space. Documents are linked when their
    sets of distinct 5-word shingles have a similarity (intersection by union) of at least 0.75; component_id is the
    smallest id that a chain of links reaches, and kept marks that document. A text of one to four words has its whole
    sequence as its only shingle; null, empty and blank texts have none and are linked with nothing. Rows that share an
    id are rows of their own, with the same id; of a row without an id, component_id may be null. Other columns are
    not read.

    Equal sets are first taken together, whatever their number. SetSketch registers of the different sets are banded
    into buckets; within a bucket, likelihood estimates say who may be similar. Their chains form families, and within
    a family the links are confirmed on the full sets. No step makes all pairs of a group: a search through the group
    asks only about rows that no link has reached yet.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = written(source.mapInArrow(_sketches, "id long, size long, set_id long, bands array<long>"), "sketches")
    different = written(sketches.where("size > 0").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands")), "sets")
    in_buckets = (different.select("set_id", F.posexplode("bands"))
                  .select("set_id", F.xxhash64("pos", "col").alias("bucket")))
    shared = in_buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("head"))
    members = written(in_buckets.join(shared.where("n > 1"), "bucket"), "buckets")
    tested = members.where(F.col("n") <= GROUP_ROWS).select("bucket", "set_id").join(different, "set_id").drop("id")
    likely = per_group(tested, "bucket", _likely_links, "a long, b long")
    # A bucket too large for one task is taken as one family without a test; its links are confirmed all the same.
    untested = members.where(F.col("n") > GROUP_ROWS).select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    families = components(likely.unionAll(untested), "families").withColumnRenamed("component", "family")
    chosen = different.select("id", "set_id").join(families.withColumnRenamed("node", "set_id"), "set_id")
    texts = source.join(chosen, "id").select("set_id", "family", "text")
    sets = texts.mapInArrow(_sets, "set_id long, family long, shingles array<long>")
    groups = components(similar_links(sets), "groups").withColumnRenamed("node", "set_id")
    labelled = sketches.select("id", "size", "set_id").join(groups, "set_id", "left").select(
        "id", "size", F.coalesce("component", "set_id").alias("component"))
    least = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return labelled.join(least, "component", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(corpus_table(spark, data_dir, "documents"))
