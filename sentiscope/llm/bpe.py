"""Byte-level BPE over whole corpora: token ids, the text they stand for, and token counts."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import corpus_table

#: How byte-level vocabularies split a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts are merged together in runs of about so many characters.
RUN_CHARACTERS = 2_000_000
#: Pre-tokens that a task remembers between runs.
REMEMBERED = 200_000
#: No token.
NONE = (1 << 20) - 1


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, description: str):
        file = json.loads(description)
        model, split = file["model"], file["pre_tokenizer"] or {}
        if (model["type"], split.get("type"), split.get("add_prefix_space"), split.get("use_regex"),
                file["normalizer"], model.get("ignore_merges", False)) != ("BPE", "ByteLevel", False, True, None, False):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        letters, ids = _byte_letters(), model["vocab"]
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.of_byte = np.full(256, NONE, dtype=np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = ids.get(letter, NONE)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        made = {int(i): r for r, i in reversed([*enumerate(self.merged)])}
        if any(max(made.get(ids[a], -1), made.get(ids[b], -1)) >= r for r, (a, b) in enumerate(pairs)):
            raise ValueError("a merge comes before the merges that make its parts")
        keys = np.array([ids[a] << 20 | ids[b] for a, b in pairs], dtype=np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or -1."""
        wanted = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many pre-tokens, and where each one's ids begin (and the last one's end).

        An index maps each pair of neighbouring tokens to all its places in all pieces. The ranks that occur are
        applied in ascending order, each at all its places at once, and the pairs that a merge makes join the index.
        They always have higher ranks, so every piece sees its merges in the order in which it would alone.
        """
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        first = np.r_[0, np.cumsum(lengths)]
        n = int(first[-1])
        token = np.append(self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)], NONE)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[first[1:][lengths > 0] - 1] = n  # place n stands for the end of a piece
        before[first[:-1][lengths > 0]] = n
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = self.rank(token[places], token[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            bounds = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]).tolist() if len(ranks) else []
            for a, b in zip(bounds, [*bounds[1:], len(ranks)]):
                rank = int(ranks[a])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(places[a:b])

        add(np.arange(n))
        while waiting:
            rank = heapq.heappop(waiting)
            places = np.unique(np.concatenate(index.pop(rank)))
            places = places[self.rank(token[places], token[after[places]]) == rank]
            follows = np.r_[False, after[places[:-1]] == places[1:]]
            if follows.any():  # of equal tokens in a row, the first two merge, then the next two
                at = np.arange(len(places))
                places = places[(at - np.maximum.accumulate(np.where(follows, 0, at))) % 2 == 0]
            gone = after[places]
            token[places], token[gone] = self.merged[rank], NONE
            following = after[gone]
            after[places], before[following] = following, places
            before[n] = n
            left = before[places]
            add(np.concatenate([left[left < n], places[following < n]]))
        kept = token[:n] != NONE
        return token[:n][kept], np.r_[0, np.cumsum(kept)][first]


def unsettled(text: str) -> bool:
    """Whether the text has characters so new that libraries don't agree yet on whether they are letters."""
    return not text.isascii() and any(unicodedata.category(x) == "Cn" for x in set(text))


class PreTokens(dict):
    """Numbers the different pre-tokens of the texts it splits; special tokens come first."""

    def __init__(self, vocabulary: Vocabulary):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__((token, i) for i, token in enumerate(vocabulary.special))
        self.find = regex.compile(PRE_TOKENS).findall
        self.apart = regex.compile(f"({'|'.join(map(regex.escape, vocabulary.special))})") if self else None
        self.library = ByteLevel(add_prefix_space=False)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number

    def split(self, text: str) -> np.ndarray:
        """The numbers of a text's pre-tokens."""
        if self.apart and self.apart.search(text):
            parts = [[x] if i % 2 else self._pieces(x) for i, x in enumerate(self.apart.split(text))]
            pieces = list(chain.from_iterable(parts))
        else:
            pieces = self._pieces(text)
        return np.array(list(map(self.__getitem__, pieces)), dtype=np.int64)

    def _pieces(self, text: str) -> list[str]:
        if unsettled(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
        return self.find(text)


def text_runs(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts and the number of the first; a null counts as an empty text."""
    run, size, at = [], 0, 0
    for i, text in enumerate(column):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARACTERS:
            yield at, run
            run, size, at = [], 0, i + 1
    if run:
        yield at, run


def _take(values: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen slices of a row of slices one after the other, and where each begins (and the last ends)."""
    lengths = (first[1:] - first[:-1])[chosen]
    to = np.r_[0, np.cumsum(lengths)]
    return values[np.repeat(first[chosen] - to[:-1], lengths) + np.arange(to[-1])], to


class Encoder:
    """Encodes texts by merging their different pre-tokens together; remembers pre-tokens between runs."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.known = PreTokens(self.vocabulary)
        self.ids = np.array([*self.vocabulary.special.values()], dtype=np.int64)
        self.first = np.arange(len(self.ids) + 1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where each text's ids begin (and the last one's end)."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = [self.known.split(text) for text in texts]
        new = [piece.encode() for piece in list(self.known)[len(self.first) - 1 :]]
        if new:
            ids, first = self.vocabulary.merge(new)
            self.first = np.r_[self.first, first[1:] + len(self.ids)]
            self.ids = np.r_[self.ids, ids]
        ids, first = _take(self.ids, self.first, np.concatenate(split))
        return ids, first[np.r_[0, np.cumsum([len(x) for x in split])]]


class Decoder:
    """Turns token ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.bytes), dtype=np.uint8)
        self.first = np.r_[0, np.cumsum([len(x) for x in vocabulary.bytes])]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The text of each slice of ids; bytes that are no UTF-8 become U+FFFD."""
        data, begins = _take(self.data, self.first, ids)
        begins = begins[first]
        return [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(begins, begins[1:])]


def encoded(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", ids_column: str = "ids",
            decoded_column: str | None = None) -> DataFrame:
    """The documents with the token ids of their whole texts, as an array column.

    Special tokens are not added, but their strings in a text become those tokens. Null and empty texts have no
    tokens. With decoded_column, the text that the ids stand for is added too, to check the round trip. Every row keeps
    its other columns; one named like a new column gives way to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    others = docs.drop(ids_column, *([decoded_column] if decoded_column else []))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in batches:
            for at, texts in text_runs(batch.column(text_column)):
                ids, first = encoder.encode(texts)
                part = batch.slice(at, len(texts))
                columns = [*part.columns, pa.ListArray.from_arrays(first.astype(np.int32), ids.astype(np.int32))]
                names = [*batch.schema.names, ids_column]
                if decoded_column:
                    columns.append(pa.array(decoder.decode(ids, first), pa.string()))
                    names.append(decoded_column)
                yield pa.record_batch(columns, names=names)

    schema = _with(others, ids_column, "array<int>")
    return others.mapInArrow(each, schema.add(decoded_column, "string") if decoded_column else schema)


def decoded(docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """The documents with the text that their token ids stand for; bytes that are no UTF-8 become U+FFFD.

    Null and empty arrays give an empty text. A column that already has the new one's name gives way to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    others = docs.drop(text_column)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column(ids_column)
                sizes = [len(x) if x.is_valid else 0 for x in lists]
                texts = decoder.decode(lists.flatten().to_numpy(), np.r_[0, np.cumsum(sizes)])
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text_column])

    return others.mapInArrow(each, _with(others, text_column, "string"))


def _with(df: DataFrame, column: str, kind: str):
    return df.withColumn(column, F.lit(None).cast(kind)).schema


def token_counts(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text",
                 count_column: str = "n_tokens") -> DataFrame:
    """The documents with the number of tokens of their whole texts; null and empty texts have none.

    Vocabulary strings that encode alone as one token are found beforehand, by encoding each of them. A pre-token
    that is one of them counts one, and only the others are merged. A column that already has the new one's name
    gives way to it.
    """
    whole = {x.decode("utf-8", "replace") for x in whole_tokens(vocabulary)}
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, whole))
    others = docs.drop(count_column)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, whole = shared.value
        known, counts = PreTokens(vocabulary), np.ones(len(vocabulary.special), dtype=np.int64)
        for batch in batches:
            for at, texts in text_runs(batch.column(text_column)):
                if len(known) > REMEMBERED:
                    known, counts = PreTokens(vocabulary), counts[: len(vocabulary.special)]
                split = [known.split(text) for text in texts]
                new = list(known)[len(counts) :]
                more = np.ones(len(new), dtype=np.int64)
                rest = [i for i, piece in enumerate(new) if piece not in whole]
                if rest:
                    more[rest] = np.diff(vocabulary.merge([new[i].encode() for i in rest])[1])
                counts = np.r_[counts, more]
                part = batch.slice(at, len(texts))
                yield pa.record_batch([*part.columns, pa.array([int(counts[x].sum()) for x in split], pa.int64())],
                                      names=[*batch.schema.names, count_column])

    return others.mapInArrow(each, _with(others, count_column, "long"))


def whole_tokens(vocabulary: Vocabulary) -> list[bytes]:
    """The vocabulary's strings that alone encode as one token and are whole UTF-8."""
    strings = [x for x in vocabulary.bytes if x and x.decode("utf-8", "ignore").encode() == x]
    return [x for x, n in zip(strings, np.diff(vocabulary.merge(strings)[1])) if n == 1]


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary.read(vocabulary_path or default_vocabulary())
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = encoded(docs, vocabulary, decoded_column="decoded")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than a limit."""
    vocabulary = Vocabulary.read(vocabulary_path or default_vocabulary())
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts(docs, vocabulary).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))


def default_vocabulary() -> str:
    """The 50,000-token vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
