"""How much more a text is like a target corpus than like the whole: a difference of cross-entropies."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import corpus_table, written
from .wordhash import NON_SPACE, mix, runs, words_of

#: Times that each pair of words counts as seen beforehand, in both models.
PRIOR = 0.1
#: Texts are taken together up to about so many words; a pair frequent in them is passed on once, with its count.
FREQUENT = 1_000_000
#: Entries are counted in 2 to the power of so many parts, by their first bits.
PART_BITS = 11

_START, _END, _FACTOR = (np.uint64(x) for x in (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D1))
_PAIR = np.uint64(1)  # the last bit of an entry: set for a pair of words, not for a word as context

_BLOCK = "ids array<{}>, lengths binary, words binary, tokens binary"
_COUNTS = "block long, part int, entries binary, counts binary"
_TOTALS = "block long, part int, counts binary, tokens long, target long, background long"


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes: first the lowest byte of each, then the next ones, as the high bytes are mostly zeros."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def _steps(numbers: np.ndarray) -> np.ndarray:
    """Each number less the one before, modulo 2**64; a cumulative sum gives the numbers again."""
    return np.diff(numbers, prepend=np.uint64(0))


def _block(ids: list[pa.Array], lengths: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Texts as one row: ids, numbers of words, the different words from the most frequent on, and each word's rank."""
    words, places, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    all_ids = pa.concat_arrays(ids)
    return pa.record_batch({
        "ids": pa.ListArray.from_arrays(pa.array([0, len(all_ids)], pa.int32()), all_ids),
        "lengths": [_packed(np.concatenate(lengths))], "words": [_packed(_steps(words[order]))],
        "tokens": [_packed(ranks[places])]})


def _blocks(size: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, hashes, gathered = [], [], [], 0
        for batch in batches:
            for at, data, offsets in runs(batch.column("text")):
                words = words_of(data, offsets, NON_SPACE)
                ids.append(batch.column("id").slice(at, len(words.counts)))
                lengths.append(words.counts)
                hashes.append(words.hashes)
                gathered += len(words.hashes) + len(words.counts)
                if gathered >= size:
                    yield _block(ids, lengths, hashes)
                    ids, lengths, hashes, gathered = [], [], [], 0
        if ids:
            yield _block(ids, lengths, hashes)
    return each


def _entries(lengths: bytes, words: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a block: all different ones, ascending; where each token's context and pair are; tokens by text.

    Tokens are the words and the end of each text that has words. A token's context is the word before it, or the start.
    """
    counts = _unpacked(lengths).astype(np.int64)
    first, full = np.r_[0, np.cumsum(counts)], np.flatnonzero(counts)
    hashes = np.r_[np.cumsum(_unpacked(words), dtype=np.uint64), _START, _END]
    ranks = _unpacked(tokens).astype(np.int64)
    before = np.insert(ranks, first[full], len(hashes) - 2)
    token = np.insert(ranks, first[full + 1], len(hashes) - 1)
    pairs, pair = np.unique(mix(hashes[before] * _FACTOR + hashes[token]) | _PAIR, return_inverse=True)
    contexts = hashes[: -1 if len(full) else 0] & ~_PAIR
    both = np.r_[contexts, pairs]
    order = np.argsort(both, kind="stable")
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return both[order], places[before], places[len(contexts) + pair], counts + (counts > 0)


def _flags(places: pa.Table) -> pa.Table:
    """The chosen texts of a block, a bit for each text."""
    at = places["place"].to_numpy()
    flags = np.zeros(at.max() + 1, dtype=bool)
    flags[at] = True
    return pa.table({"block": places["block"][:1], "chosen": pa.array([np.packbits(flags).tobytes()])})


def _block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the target texts and the background texts of a block have each entry, in a row for each part."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
            entries, context, pair, counts = _entries(row["lengths"], row["words"], row["tokens"])
            in_target = np.full(len(counts), row["target"], dtype=np.float64)
            in_target[np.flatnonzero(np.unpackbits(np.frombuffer(row["chosen"] or b"", dtype=np.uint8)))] = 1
            in_target = np.repeat(in_target, counts)
            target, background = (sum(np.bincount(x, weights, len(entries)) for x in (context, pair))
                                  for weights in (in_target, np.full(len(pair), row["background"], dtype=np.float64)))
            parts = (entries >> np.uint64(64 - PART_BITS)).astype(np.int32)
            first = np.flatnonzero(np.diff(parts, prepend=-1))
            spans = list(zip(first, np.r_[first[1:], len(entries)]))
            yield pa.record_batch({
                "block": pa.array(np.full(len(first), row["block"], dtype=np.int64)), "part": parts[first],
                "entries": pa.array([_packed(_steps(entries[a:b])) for a, b in spans], pa.binary()),
                "counts": pa.array([_packed(np.r_[target[a:b], background[a:b]]) for a, b in spans], pa.binary())})


def _totals(part: pa.Table) -> pa.Table:
    """For each block, the counts of its entries in all blocks; the first row has the sums of the part."""
    found = [np.cumsum(_unpacked(x.as_py()), dtype=np.uint64) for x in part["entries"]]
    counts = [_unpacked(x.as_py()).reshape(2, -1) for x in part["counts"]]
    entries, places = np.unique(np.concatenate(found), return_inverse=True)
    totals = np.stack([np.bincount(places, x) for x in np.concatenate(counts, axis=1)])
    ends = np.cumsum([len(x) for x in found])
    contexts = totals[:, (entries & _PAIR) == 0]
    sums = {"tokens": np.count_nonzero(contexts.any(axis=0)), "target": contexts[0].sum(),
            "background": contexts[1].sum()}
    return pa.table({
        "block": part["block"], "part": part["part"],
        "counts": pa.array([_packed(totals[:, places[b - len(x) : b]].ravel()) for x, b in zip(found, ends)],
                           pa.binary()),
        **{name: pa.array([int(n)] + [0] * (len(found) - 1), pa.int64()) for name, n in sums.items()}})


def _scores(tokens: int, scale: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def each(block: pa.Table, totals: pa.Table) -> pa.Table:
        ids = block["ids"].combine_chunks().flatten()
        if not block.num_rows:  # texts that were only counted
            return pa.table({"id": ids, "n_tokens": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        entries, context, pair, counts = _entries(*(block[c][0].as_py() for c in ("lengths", "words", "tokens")))
        value = np.zeros(len(entries))
        if len(entries):
            parts = [_unpacked(x.as_py()).reshape(2, -1) for x in totals.sort_by("part")["counts"]]
            target, background = np.concatenate(parts, axis=1).astype(np.float64)
            seen = target + background > 0
            of_pairs = (entries & _PAIR)[seen] > 0
            prior = np.where(of_pairs, PRIOR, PRIOR * tokens)
            ratio = np.log((target[seen] + prior) / (background[seen] * scale + prior))
            value[seen] = np.where(of_pairs, ratio, -ratio)
        sums = np.bincount(np.repeat(np.arange(len(counts)), counts), value[context] + value[pair], len(counts))
        return pa.table({"id": ids, "n_tokens": pa.array(counts, pa.int64()),
                         "score": pa.array(sums / np.maximum(counts, 1), mask=counts == 0)})
    return each


def loss_differences(docs: DataFrame, target: DataFrame, background: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """For each document, its tokens and its mean loss under the background model less that under the target model.

    Returns doc_id, n_tokens and score, in nats per token: above 0, a text is more like the target texts. Tokens are
    the words, with ASCII letters in lower case, and the end of the text. The models give each token a probability
    after the one before it, from counts of all word pairs of all their texts. They are matched: one vocabulary, the
    same smoothing, and background counts scaled to the size of the target. A null, empty or blank text has no tokens
    and a null score. Repeated rows each have a result; other columns are not read. With an empty target all scores
    are 0; with an empty background, that model gives all tokens the same probability.

    A target without the text column names documents of docs by their ids. That, and docs itself as the background,
    spares reading and counting texts twice.

    With c the counts and V the number of different tokens, a pair's probability is (c(pair) + PRIOR) /
    (c(first) + PRIOR * V). So a text's score is a sum of one value for each pair and each first word, and entries that
    neither corpus has add nothing. Texts are taken in blocks of a bounded size. A block passes on each of its entries
    once, with its counts, and gets back the counts of all blocks in the same order. So no entry is a hot key, and what
    is written and shuffled grows no faster than the texts.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    by_id = text_column not in target.columns

    def blocks_of(texts: DataFrame, scored: bool, in_target: bool, in_background: bool) -> DataFrame:
        ids = F.col(id_column) if scored else F.lit(None).cast(kind)
        return texts.select(ids.alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
            _blocks(FREQUENT), _BLOCK.format(kind)).select(
            "*", F.lit(scored).alias("scored"), F.lit(in_target).alias("target"),
            F.lit(in_background).alias("background"))

    blocks = blocks_of(docs, True, False, background is docs)
    if not by_id:
        blocks = blocks.unionAll(blocks_of(target, False, True, False))
    if background is not docs:
        blocks = blocks.unionAll(blocks_of(background, False, False, True))
    blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")

    texts = blocks.drop("ids")
    if by_id:
        places = blocks.where("scored").select("block", F.posexplode("ids").alias("place", "id")).join(
            target.select(F.col(id_column).alias("id")), "id", "left_semi")
        flags = places.groupBy("block").applyInArrow(_flags, "block long, chosen binary")
        texts = texts.join(written(flags, "flags"), "block", "left")
    else:
        texts = texts.withColumn("chosen", F.lit(None).cast("binary"))
    counts = texts.mapInArrow(_block_counts, _COUNTS)
    totals = written(counts.groupBy("part").applyInArrow(_totals, _TOTALS), "totals")
    tokens, in_target, in_background = totals.agg(*(F.sum(c) for c in ("tokens", "target", "background"))).first()
    scale = in_target / in_background if in_background else 1.0

    scored = blocks.where("scored").select("block", "ids", "lengths", "words", "tokens")
    return scored.groupBy("block").cogroup(totals.select("block", "part", "counts").groupBy("block")).applyInArrow(
        _scores(tokens or 0, scale), f"id {kind}, n_tokens long, score double").withColumnRenamed("id", id_column)


def document_loss_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document is like those labelled as good and harmless than like all documents."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    good = corpus_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return loss_differences(docs, good, docs)
