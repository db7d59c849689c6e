"""Token-id files: documents encoded, packed and stored in doc_id order, for training jobs to stream.

A file holds segments of whole documents, and a segment holds blocks of up to
``BLOCK`` ids. Each block is packed by patched frame of reference: the smallest
id is subtracted, the rest is packed with the bit width that ``FIT`` of the ids
need, and the few that need more are stored whole in an exception list. A
segment records where each of its blocks and documents starts, so a reader can
go to any document without unpacking what stands before it.

Spark writes and reads the files (as Parquet rows with a binary column), so they
can be in any store, and a task that is run again replaces what it left.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statforge.llm.byte_pairs import REMEMBER, share_file
from statforge.session import ship_package

BLOCK = 4096
FIT = 0.95
#: A segment ends with the document that brings it to this many ids.
SEGMENT = 1 << 18
END = 1
#: Text for each file; a small table has as many files as a shuffle has parts.
PART_BYTES = 128 << 20
#: Text that is encoded at once.
BATCH_BYTES = 4 << 20
#: Words that the library encodes at once.
LINE = 50


def pack_block(ids: np.ndarray) -> bytes:
    """Count, minimum, width and number of exceptions (32 bits each), packed ids, exception positions, exception values."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype("<u4")
    fit = int(np.partition(rest, k := min(len(rest) - 1, int(FIT * len(rest))))[k])
    width = fit.bit_length()
    out = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little") if width else np.zeros(0, np.uint8)
    head = np.array([len(ids), low, width, len(out)], "<u4")
    return b"".join([head.tobytes(), np.packbits(bits).tobytes(), out.astype("<u4").tobytes(), rest[out].tobytes()])


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    n, low, width, more = np.frombuffer(data, "<u4", 4, at).tolist()
    at += 16
    size = (n * width + 7) // 8
    rest = np.zeros((n, 32), np.uint8)
    rest[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width).reshape(n, width)
    rest = np.packbits(rest, axis=1, bitorder="little").view("<u4").reshape(-1)
    at += size
    rest[np.frombuffer(data, "<u4", more, at)] = np.frombuffer(data, "<u4", more, at + 4 * more)
    return rest + np.uint32(low)


#: White space beyond ASCII, as code points.
WIDE_SPACE = [c for c in range(0x80, 0x3001) if chr(c).isspace()]
ASCII_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
SMALL = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
#: Kinds of bytes: parts of unusual characters, letters, digits, apostrophes and other signs.
UNUSUAL, LETTER, DIGIT, APOSTROPHE, SIGN = range(5)
KIND = np.array([
    UNUSUAL if b > 127 else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else APOSTROPHE if b == 39 else SIGN for b in range(256)
], np.uint8)
#: By the kinds before and after: whether the vocabulary's rules always cut there. They may join an apostrophe with what follows.
APART = np.zeros((5, 5), bool)
APART[LETTER, [DIGIT, APOSTROPHE, SIGN]] = APART[DIGIT, [LETTER, DIGIT, APOSTROPHE, SIGN]] = True
APART[SIGN, [LETTER, DIGIT]] = APART[APOSTROPHE, DIGIT] = True


def cut(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts, in lower case, and how many each text has.

    Texts are cut at white space, and where the vocabulary's rules would cut
    them anyway; so there are few different pieces. What may hold a special
    token stays whole and as it is. This works on the bytes of all texts at once.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    space = ASCII_SPACE[data]
    two = np.flatnonzero(data[:-1] == 0xC2)
    two = two[np.isin(data[two + 1], [c for c in WIDE_SPACE if c < 0xC0])]
    three = np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    code = (data[three] & 15).astype(int) << 12 | (data[three + 1] & 63).astype(int) << 6 | data[three + 2] & 63
    three = three[np.isin(code, WIDE_SPACE)]
    space[np.concatenate([two, two + 1, three, three + 1, three + 2])] = True

    before = np.zeros(len(data) + 1, np.int32)
    np.cumsum(~space, out=before[1:])  # bytes of pieces before each byte
    kept, first = data[~space], np.zeros(before[-1] + 1, bool)
    first[before[1:-1][~space[1:] & space[:-1]]] = True
    first[before[ends]] = True
    first[0] = first[-1] = True
    special = np.flatnonzero((kept[:-1] == 60) & (kept[1:] == 124))  # <|
    whole = np.flatnonzero(first) if len(special) else first

    kind = KIND[kept]
    latin = np.flatnonzero(kept[:-1] == 0xC3)
    latin = latin[~np.isin(kept[latin + 1], [0x97, 0xB7])]  # the signs for times and divided by
    kind[latin] = kind[latin + 1] = LETTER
    first[1:-1] |= APART[kind[:-1], kind[1:]]
    small = SMALL[kept]
    for k in np.unique(np.searchsorted(whole, special, "right")) if len(special) else ():
        a, b = whole[k - 1], whole[k]
        first[a + 1 : b] = False
        small[a:b] = kept[a:b]
    starts = np.flatnonzero(first)
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(small))
    return pieces.dictionary_encode(), np.diff(np.searchsorted(starts, before[ends]))


class Encoder:
    """The tokenizers library, called once for each different piece that a task sees."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        #: By id, whether it ends a word.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        #: Number of each known piece; by number, where its ids start in ``ids``; the last entry is their end.
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def look_up(self, pieces: list[str]) -> tuple[list[np.ndarray], list[int]]:
        """The ids of all pieces, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return [np.array(ids, np.uint32) for ids in found], [len(ids) for ids in found]

    def learn(self, new: list[str]) -> None:
        """Encode new pieces. Words go in lines of ``LINE``, if each has one end there, as that takes half the time."""
        words, ids, sizes = [p for p in new if p.isalpha()], [], []
        lines = [words[k : k + LINE] for k in range(0, len(words), LINE)]
        for line, e in zip(lines, self.tokenizer.encode_batch_fast([" ".join(w) for w in lines], add_special_tokens=False), strict=True):
            own = np.array(e.ids, np.uint32)
            ends = np.flatnonzero(self.ends[own]) + 1
            if len(ends) == len(line):
                ids.append(own)
                sizes += np.diff(ends, prepend=0).tolist()
            else:
                some, lengths = self.look_up(line)
                ids += some
                sizes += lengths
        others = [p for p in new if not p.isalpha()]
        some, lengths = self.look_up(others)
        first = len(self.known)
        self.known.update(zip(words + others, range(first, first + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, *ids, *some])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.array(sizes + lengths, np.int64))])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        coded, counts = cut(texts)
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > 2 * REMEMBER:
            self.forget()
        if new := [p for p in pieces if p not in self.known]:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
        at = self.starts[number]
        size = self.starts[number + 1] - at
        done = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(at - done[:-1], size)]
        ends = done[np.cumsum(counts)].tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``BATCH_BYTES`` or a little more, as larger ones have fewer different pieces for their size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= BATCH_BYTES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


@lru_cache(1)
def encoder_of(path: str) -> Encoder:
    """The encoder of a Python worker, which keeps what it has seen from task to task."""
    return Encoder(path)


FILE_SCHEMA = "shard int, start bigint, n_ids bigint, doc_ids array<{0}>, lengths array<bigint>, block_starts array<bigint>, payload binary"


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the ids of all documents, each followed by ``END``, in ascending doc_id order (nulls first, then by text)."""
    spark = documents.sparkSession
    ship_package(spark)
    name, kind = share_file(spark, tokenizer_path), documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    placed = texts.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = encoder_of(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        docs, ids, lengths, held, types = [], [], [], 0, None
        end = np.array([END], "<u4")

        def segment() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            blocks = [pack_block(flat[k : k + BLOCK]) for k in range(0, len(flat), BLOCK)]
            starts = np.cumsum([0, *map(len, blocks[:-1])])
            row = {
                "shard": pa.array([shard], pa.int32()), "start": pa.array([start], pa.int64()), "n_ids": pa.array([len(flat)], pa.int64()),
                "doc_ids": pa.array([docs], pa.list_(types)), "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "block_starts": pa.array([starts], pa.list_(pa.int64())), "payload": pa.array([b"".join(blocks)], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(row)

        for batch in joined(batches):
            types = batch.column("doc_id").type
            for doc, own in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                docs.append(doc)
                ids += (own, end)
                lengths.append(len(own) + 1)
                held += len(own) + 1
                if held >= SEGMENT:
                    made = segment()
                    start += made.column("n_ids")[0].as_py()
                    docs, ids, lengths, held = [], [], [], 0
                    yield made
        if docs:
            yield segment()

    placed.mapInArrow(run, FILE_SCHEMA.format(kind)).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32, end ids included."""
    ship_package(spark)
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    totals = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row for each file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                docs, at = batch.column("doc_ids")[k].values, batch.column("at")[k].as_py()
                lengths = np.array(batch.column("lengths")[k].as_py(), np.int64)
                data = batch.column("payload")[k].as_py()
                flat = np.concatenate([unpack_block(data, b) for b in batch.column("block_starts")[k].as_py()]).astype("<u4")
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(flat[e - n : e].tobytes()) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                columns = [docs, pa.array(at + ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = files.join(bases, "shard").select((F.col("base") + F.col("start")).alias("at"), "doc_ids", "lengths", "block_starts", "payload")
    return placed.mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
