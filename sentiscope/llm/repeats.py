"""Long strings that occur before, within a document or in an earlier one, found as by sorting suffixes.

Suffixes fall into buckets by their first eight bytes. A bucket is refined by the bucket of the suffix a little further on,
so identifiers of 8 bytes give those of 16, these those of 32 and so on; no text is compared letter by letter. Identifiers
are 64-bit hashes of the two that they come from, so all tasks agree on them without numbering buckets.

Only one suffix in about 25 is sorted: each string of the wanted length is represented by the suffix, among those that begin
in it, with the smallest identifier, and equal strings by the same one. Neighbouring strings with the same representative
make up a stretch. Buckets of one suffix, and of equal stretches, are finished; the first stretch of each kind in the others
is refined to single strings.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import corpus_table, written
from .wordhash import mix, runs

#: Strings of so many bytes that occur before are removed.
LENGTH = 100
#: Length of the suffixes' beginnings that are sorted first.
_BEGINNING = 48
_CHOICES = LENGTH - _BEGINNING + 1
#: Bytes that are looked at together, and rows that a task holds before it sends them on.
_PIECE, _HELD = 1 << 20, 1 << 20
#: Documents looked at to find beginnings so frequent that their bucket has to be split.
_SAMPLE = 2000
_ROW = "kind long, bucket long, stretch long, doc long, at long"
_SPAN = "doc long, low long, high long, open boolean"


def _joined(first: np.ndarray, further: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + further)


def _identifiers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket identifiers by the first 48, 64 and 100 bytes of all suffixes that are so long."""
    buffer = np.ascontiguousarray(data)
    known = mix(np.ndarray((len(buffer) - 7,), dtype="<u8", buffer=buffer, strides=(1,)).copy())
    for size in (8, 16):
        known = _joined(known[:-size], known[size:])
    beginning = _joined(known[:-16], known[16:])
    known = _joined(known[:-32], known[32:])
    return beginning, known, _joined(known[:-(LENGTH - 64)], known[LENGTH - 64:])


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of texts, where strings of the wanted length begin there, in which text each lies, and where in it."""
    for first, data, offsets in runs(column):
        texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for at in range(0, len(data) - LENGTH + 1, _PIECE):
            piece = data[at:at + _PIECE + LENGTH - 1]
            begins = np.arange(at, at + len(piece) - LENGTH + 1)
            text = texts[at:at + len(begins)]
            whole = offsets[text + 1] - begins >= LENGTH
            begins, text = begins[whole], text[whole]
            if len(begins):
                yield piece, begins - at, first + text, begins - offsets[text]


def _stretches(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For each stretch of strings with one representative: its bucket, identifier, text and place with extent."""
    for data, begins, text, place in _pieces(column):
        beginning, half, _ = _identifiers(data)
        least = (beginning & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(beginning), dtype=np.uint64)
        width = 1
        while 2 * width <= _CHOICES:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:len(least) - (_CHOICES - width)], least[_CHOICES - width:])
        chosen = (least[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(begins), dtype=bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (begins[1:] != begins[:-1] + 1)
        first = np.flatnonzero(new)
        more = np.diff(np.append(first, len(begins))) - 1
        low = begins[first]
        tail = more + LENGTH - 64  # three overlapping identifiers cover a stretch
        shape = (more << 8 | chosen[first] - low).astype(np.uint64)
        stretch = _joined(_joined(half[low], half[low + tail // 2]), _joined(half[low + tail], shape))
        yield beginning[chosen[first]], stretch, text[first], place[first] << 8 | more


def _strings(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For each string of the wanted length: its bucket, some more bits to tell it by, text and place."""
    for data, begins, text, place in _pieces(column):
        _, half, whole = _identifiers(data)
        yield whole[begins], half[begins] & np.uint64(0xFFFF), text, place << 8


def _merged(doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of each document as one."""
    order = np.lexsort((low, doc))
    doc, low, high = doc[order], low[order], high[order]
    shift = np.cumsum(np.append(0, doc[1:] != doc[:-1])) * (int(high.max(initial=0)) + 1)
    reach = np.maximum.accumulate(high + shift)
    new = np.flatnonzero(np.append(True, (low + shift)[1:] > reach[:-1]) | np.append(True, doc[1:] != doc[:-1]))
    return doc[new], low[new], (reach - shift)[np.append(new[1:], len(doc)) - 1]


def _sent(found: list[tuple[np.ndarray, ...]], frequent: np.ndarray) -> pa.RecordBatch:
    """Rows to sort: the first of all equal ones, and as spans (kind 0) what the others cover, which is known already."""
    bucket, stretch, doc, at = map(np.concatenate, zip(*found))
    order = np.lexsort((at, doc, stretch, bucket))
    bucket, stretch, doc, at = bucket[order], stretch[order], doc[order], at[order]
    again = np.append(False, (bucket[1:] == bucket[:-1]) & (stretch[1:] == stretch[:-1]))
    spans = _merged(doc[again], at[again] >> 8, (at[again] >> 8) + (at[again] & 255) + LENGTH) if again.any() else [at[:0]] * 3
    bucket, stretch, doc, at = bucket[~again], stretch[~again], doc[~again], at[~again]
    hot = np.isin(bucket, frequent)
    bucket = np.where(hot, _joined(bucket, stretch), bucket)
    kind = np.append(np.where(hot, 2, 1), np.zeros(len(spans[0]), dtype=np.int64))
    columns = (kind, np.append(bucket.view(np.int64), mix(spans[0].astype(np.uint64)).view(np.int64)),
               np.append(stretch.view(np.int64), spans[2]), np.append(doc, spans[0]), np.append(at, spans[1]))
    return pa.record_batch([pa.array(x) for x in columns], names=["kind", "bucket", "stretch", "doc", "at"])


def _sorted_out(rows: DataFrame) -> DataFrame:
    """Spans of bytes covered by a string that occurs before (open: false), and of places where strings begin that are still
    to be told apart (open: true).

    Rows with equal stretches come in order, so all but the first are covered. The first ones are open if their bucket has
    different stretches. Buckets pass by in sorted order, so none is held in memory; one row waits for the next.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, waiting = (-1, 0, 0), None
        for batch in batches:
            if not batch.num_rows:
                continue
            kind, bucket, stretch, doc, at = (c.to_numpy() for c in batch.columns)
            new_bucket = np.append((kind[0], bucket[0]) != last[:2], (kind[1:] != kind[:-1]) | (bucket[1:] != bucket[:-1]))
            new = new_bucket | np.append(stretch[0] != last[2], stretch[1:] != stretch[:-1])
            last = kind[-1], bucket[-1], stretch[-1]
            span = kind == 0
            covered = ~new & ~span
            low, more = at >> 8, at & 255
            first = np.flatnonzero(new & ~span)
            mixed = ~new_bucket[first] | (kind[first] == 2)
            mixed[:-1] |= ~new_bucket[first[1:]]
            opened = first[mixed]
            parts = [(doc[span], at[span], stretch[span], False), (doc[covered], low[covered], (low + more + LENGTH)[covered], False),
                     (doc[opened], low[opened], (low + more + LENGTH)[opened], True)]
            if len(first):
                if waiting is not None and not new_bucket[first[0]]:
                    parts.append((*waiting, True))
                end = first[-1]
                waiting = None if mixed[-1] else tuple(x[end:end + 1] for x in (doc, low, low + more + LENGTH))
            yield pa.record_batch([pa.array(np.concatenate([p[i] for p in parts])) for i in range(3)] + [
                pa.array(np.repeat([p[3] for p in parts], [len(p[0]) for p in parts]))], names=["doc", "low", "high", "open"])

    order = ["kind", "bucket", "stretch", "doc", "at"]
    return rows.repartition("bucket").sortWithinPartitions(*order).select(*order).mapInArrow(each, _SPAN)


def _rows(batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]], find: Callable, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows to sort, from batches of texts with their documents and where in these they begin."""
    found, held = [], 0
    for column, doc, shift in batches:
        for bucket, stretch, text, at in find(column):
            found.append((bucket, stretch, doc[text], at + (shift[text] << 8)))
            held += len(text)
            if held >= _HELD:
                yield _sent(found, frequent)
                found, held = [], 0
    if found:
        yield _sent(found, frequent)


def _of_documents(frequent: np.ndarray) -> Callable:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((b["text"], b["doc"].to_numpy(), np.zeros(b.num_rows, dtype=np.int64)) for b in batches if b.num_rows)
        yield from _rows(texts, _stretches, frequent)
    return each


def _of_open_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def cut() -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            texts, docs, lows = [], [], []
            for doc, packed, spans in zip(*(batch[c].to_pylist() for c in ("doc", "packed", "spans"))):
                text = zlib.decompress(packed)
                low, high = (np.array([s[x] for s in spans]) for x in ("low", "high"))
                for a, b in sorted(set(zip(low.tolist(), high.tolist()))):
                    texts.append(text[a:b])
                    docs.append(doc)
                    lows.append(a)
            if texts:
                yield pa.array(texts, pa.large_binary()).view(pa.large_string()), np.array(docs), np.array(lows)
    yield from _rows(cut(), _strings, np.empty(0, dtype=np.uint64))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [zlib.compress((text or "").encode(), 1) for text in batch["text"].to_pylist()]
        yield pa.record_batch([batch["doc"], pa.array(packed, pa.binary())], names=["doc", "packed"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for packed, spans in zip(batch["packed"].to_pylist(), batch["spans"].to_pylist()):
            text, at, parts, gone = zlib.decompress(packed), 0, [], []
            for span in sorted(spans or [], key=lambda x: x["low"]):
                if gone and span["low"] <= gone[-1]["high"]:
                    gone[-1]["high"] = max(gone[-1]["high"], span["high"])
                else:
                    gone.append(span)
            for span in gone:
                parts.append(text[at:span["low"]])
                at = span["high"]
            sizes.append(len(text))
            removed.append(gone)
            kept.append(b"".join([*parts, text[at:]]))
        spans = pa.array(removed, pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))
        yield pa.record_batch([batch["doc"], pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())],
                              names=["doc", "n_bytes", "spans", "kept"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's bytes without those covered by a string of 100 bytes that occurs before: id, n_bytes, spans, kept.

    A string occurs before if an equal one begins in a document with a smaller id, or earlier in the same one; both may
    overlap. It is judged by the whole texts, not by what is left of them. spans says which bytes are removed (low to
    high, which is not one of them), kept holds the others in order. Texts are UTF-8; null ones are empty. Documents without
    an id come first. Those that share one, or have none, are ordered by their texts and each is judged by itself.

    Texts are read where they lie; only one row for about 25 bytes is sorted. Texts travel, packed, to the spans found.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    shared = rows.groupBy("doc").agg(F.count(F.lit(1)).alias("n")).where("doc is null or n > 1")
    if not shared.isEmpty():
        ordered = rows.orderBy(F.col("doc").asc_nulls_first(), "text")
        rows = written(ordered.withColumn("doc", F.monotonically_increasing_id()), "repeats-documents")
    texts = rows.select("doc", "text")
    count = texts.count()
    sample = texts.sample(min(1.0, _SAMPLE / max(count, 1)), seed=3).mapInArrow(_of_documents(np.empty(0, dtype=np.uint64)), _ROW)
    often = sample.where("kind = 1").groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= _SAMPLE // 50)
    frequent = np.array([r["bucket"] for r in often.collect()], dtype=np.int64).view(np.uint64)

    def listed(spans: DataFrame) -> DataFrame:
        return spans.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    packed = texts.mapInArrow(_packed, "doc long, packed binary")
    first = written(_sorted_out(texts.mapInArrow(_of_documents(frequent), _ROW)), "repeats-stretches")
    strings = packed.join(listed(first.where("open")), "doc").mapInArrow(_of_open_spans, _ROW)
    second = written(_sorted_out(strings).where("not open"), "repeats-strings")
    covered = first.where("not open").unionAll(second).select("doc", "low", "high")
    kept = packed.join(listed(covered), "doc", "left").mapInArrow(
        _kept, "doc long, n_bytes long, spans array<struct<low: long, high: long>>, kept binary")
    if shared.isEmpty():
        return kept.withColumnRenamed("doc", id_column)
    return kept.join(rows.select("doc", F.col("id").alias(id_column)), "doc").select(id_column, "n_bytes", "spans", "kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs before, and a checksum of what is left."""
    found = without_repeats(corpus_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["high"] - x["low"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
