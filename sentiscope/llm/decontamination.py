"""Benchmark passages inside documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import corpus_table, written
from .wordhash import ALPHANUMERIC, Words, runs, words_of

#: Every shared passage of at least so many words is found.
WINDOW_WORDS = 10
#: Words in a fingerprint. The smallest hash of a window's word groups stands for the window.
FINGERPRINT_WORDS = 5
#: Most benchmark windows that tasks hold at a time; more are searched for in several passes.
BLOCK_WINDOWS = 1_000_000


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of the window of so many words from each place on, and whether it lies in one text.

    Shorter windows, those of items with fewer words, are their own fingerprints.
    """
    hashes, whole = words.ngrams(length)
    if length < WINDOW_WORDS:
        return hashes, whole
    grams, _ = words.ngrams(FINGERPRINT_WORDS)
    least = grams.copy()
    for k in range(1, length - FINGERPRINT_WORDS + 1):
        np.minimum(least[:-k], grams[k:], out=least[:-k])
    return least, whole


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in runs(batch.column("text")):
            words = words_of(data, offsets, ALPHANUMERIC)
            text, counts = words.text_of_word(), words.counts
            for length in range(1, WINDOW_WORDS + 1):
                fitting = (counts == length) if length < WINDOW_WORDS else (counts >= length)
                if not fitting.any():
                    continue
                fingerprints, whole = _windows(words, length)
                places = np.flatnonzero(whole & fitting[text])
                yield pa.record_batch({
                    "item": batch.column("item").take(pa.array(text[places] + at)),
                    "length": pa.array(np.full(len(places), length, dtype=np.int32)),
                    "fingerprint": fingerprints[places].view(np.int64),
                    "hash": words.ngrams(length)[0][places].view(np.int64),
                })


class _Index:
    """Windows of one length: sorted fingerprints, sorted window hashes, and the items that hold each window."""

    def __init__(self, length: int, table: pa.Table):
        self.length = length
        self.fingerprints = np.unique(table["fingerprint"].to_numpy().view(np.uint64))
        hashes = table["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first = np.unique(hashes[order], return_index=True)
        self.first = np.r_[self.first, len(hashes)]
        self.items = table["item"].combine_chunks().take(pa.array(order))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Places of windows that items hold, and the number of each such window in this index."""
        fingerprints, whole = _windows(words, self.length)
        changes = np.ones(len(fingerprints), dtype=bool)  # neighbouring windows mostly share their fingerprint
        changes[1:] = fingerprints[1:] != fingerprints[:-1]
        known = _member(self.fingerprints, fingerprints[changes])[np.cumsum(changes) - 1]
        places = np.flatnonzero(known & whole)
        if not len(places):
            return places, places
        hashes = words.ngrams(self.length)[0][places]
        same = _member(self.hashes, hashes)
        return places[same], np.searchsorted(self.hashes, hashes[same])


def _member(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _marks(indexes: list[_Index]):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in runs(batch.column("text")):
                words = words_of(data, offsets, ALPHANUMERIC)
                n = len(words.counts)
                part = batch.slice(at, n)
                spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for index in indexes if len(words.hashes) else []:
                    places, windows = index.search(words)
                    texts = np.searchsorted(words.first, places, side="right") - 1
                    bounds = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]]) if len(texts) else []
                    for a, b in zip(bounds, [*bounds[1:], len(texts)]):
                        i = int(texts[a])
                        starts = (places[a:b] - words.first[i]).tolist()
                        spans[i] = _joined(spans[i] + [{"start": s, "end": s + index.length} for s in starts])
                        held = {x for w in np.unique(windows[a:b]) for x in
                                index.items[int(index.first[w]) : int(index.first[w + 1])].to_pylist()}
                        items[i] = sorted((held | set(items[i])) - {None})
                yield pa.record_batch([part.column("id"), part.column("text"), pa.array(words.counts, pa.int64()),
                                       pa.array(spans, batch.schema.field("spans").type),
                                       pa.array(items, pa.list_(pa.string()))], names=batch.schema.names)
    return each


def _joined(spans: list[dict]) -> list[dict]:
    """Spans in order, with those that overlap or touch made one."""
    joined: list[dict] = []
    for span in sorted(spans, key=lambda x: x["start"]):
        if joined and span["start"] <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
        else:
            joined.append(dict(span))
    return joined


def benchmark_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Where documents hold passages of benchmark items: id, n_words, spans, items; a row for each document.

    Words are runs of digits, letters (ASCII ones in lower case) and characters outside ASCII. A passage is any ten
    consecutive words of an item, or all words of a shorter one. Spans are the hit words (start, end exclusive, counted
    in words), joined and in order; items are the distinct ids, as sorted strings, of those with a passage in the
    document. Null and empty texts have no words and match nothing; passages of items without an id are marked, but
    not named. Rows that repeat an id each have a result. Other columns are not read.

    Each window is known by the smallest hash of its five-word groups, so documents are searched for those few
    fingerprints, and the whole window is compared where one occurs. Tasks get the benchmark's windows in blocks of a
    fixed size and read the documents where they lie, without a shuffle; a benchmark of more than one block takes a
    pass for each.
    """
    spark = docs.sparkSession
    windows = written(items.select(F.col(item_column).cast("string").alias("item"),
                                   F.col(item_text_column).cast("string").alias("text"))
                      .mapInArrow(_item_windows, "item string, length int, fingerprint long, hash long").distinct(),
                      "windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    marked = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        table = windows.where(F.pmod(F.xxhash64("hash", "item"), F.lit(blocks)) == block).toArrow()
        lengths = table["length"].to_numpy()
        indexes = [_Index(int(n), table.filter(pa.array(lengths == n))) for n in np.unique(lengths)]
        shared = spark.sparkContext.broadcast(indexes)
        marked = marked.mapInArrow(lambda batches, shared=shared: _marks(shared.value)(batches), marked.schema)
        if block + 1 < blocks:
            marked = written(marked, "passages")
    return marked.select(F.col("id").alias(id_column), "n_words", "spans", "items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words lie in benchmark passages, and of which items."""
    found = benchmark_passages(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
