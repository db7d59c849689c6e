"""Byte-pair encoding and decoding of documents with a public tokenizer's vocabulary file.

Words are cut and cleaned by the rules of the file. Within a word, merges come
from a priority queue of ranks over a doubly linked list of symbols: the lowest
rank, leftmost first, joins two neighbours and queues the pairs that this makes;
entries whose symbols have changed since are skipped. Tasks remember the ids of
the pieces they have seen, up to ``REMEMBER`` of them.

Decoding looks each id up in the vocabulary and joins the strings.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from statforge.llm.tables import map_texts

REMEMBER = 300_000
ID_BITS = 20
#: White space as the vocabulary's rules see it; str.split() also splits at these four control characters.
SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]+")
CONTROL = re.compile("[\x1c-\x1f]")


#: Below U+0250, cleaning is lower-casing and every Unicode version agrees on what a letter is: the file's
#: own rules are only called for other characters.
PLAIN = re.compile("[\x21-\u024f]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def pieces(text: str) -> list[str]:
    """What stands between white space."""
    return [p for p in SPACE.split(text) if p] if CONTROL.search(text) else text.split()


class BytePairs:
    """The vocabulary, merges and special tokens of a tokenizer file whose words never span white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        #: By the ids of two neighbours (the first shifted): the rank of their merge; by rank: the id it makes.
        self.ranks, self.made = {}, []
        for k, (a, b) in enumerate(pairs):
            self.ranks[self.vocab[a] << ID_BITS | self.vocab[b]] = k
            self.made.append(self.vocab[a + b])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocab | self.special).items()}
        self.special_in = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        rules = Tokenizer.from_file(path)
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in steps if p["type"] == "Split")).findall
        self.shown = byte_characters()
        self.clean, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.seen: dict[str, bytes] = {}
        self.seen_words: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word, given in the vocabulary's characters."""
        known = [*word[:-1], word[-1] + self.end]
        symbol = [self.vocab[c] for c in known if c in self.vocab]
        n, ranks = len(symbol), self.ranks
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        due = [ranks.get(a << ID_BITS | b, -1) for a, b in zip(symbol, symbol[1:], strict=False)]
        queue = [r << 32 | k for k, r in enumerate(due) if r >= 0]
        due.append(-1)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, k = entry >> 32, entry & 0xFFFFFFFF
            if due[k] != rank:
                continue  # stale: one of the two symbols has been merged since
            gone = after[k]
            symbol[k], symbol[gone], due[gone] = self.made[rank], -1, -1
            right = after[k] = after[gone]
            left = before[k]
            due[k] = -1
            if right < n:
                before[right] = k
                due[k] = r = ranks.get(symbol[k] << ID_BITS | symbol[right], -1)
                if r >= 0:
                    heappush(queue, r << 32 | k)
            if left >= 0:
                due[left] = r = ranks.get(symbol[left] << ID_BITS | symbol[k], -1)
                if r >= 0:
                    heappush(queue, r << 32 | left)
        return [s for s in symbol if s >= 0]

    def piece(self, piece: str) -> bytes:
        ids: list[bytes] = []
        for part in self.special_in.split(piece) if self.special else [piece]:
            if part in self.special:
                ids.append(array("I", [self.special[part]]).tobytes())
            elif part:
                if PLAIN.fullmatch(part):
                    words = ["".join([self.shown[b] for b in w.encode()]) for w in self.words(part.lower())]
                else:
                    words = [w for w, _ in self.cut(self.clean(part))]
                for word in words:
                    own = self.seen_words.get(word)
                    if own is None:
                        if len(self.seen_words) >= REMEMBER:
                            self.seen_words.clear()
                        own = self.seen_words[word] = array("I", self.merge(word)).tobytes()
                    ids.append(own)
        return b"".join(ids)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; special tokens written out in it count as such."""
        seen, out = self.seen, []
        for p in pieces(text):
            ids = seen.get(p)
            if ids is None:
                if len(seen) >= REMEMBER:
                    seen.clear()
                ids = seen[p] = self.piece(p)
            out.append(ids)
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def share_file(spark: SparkSession, path: str) -> str:
    """Send a driver-side file to every executor; its name for ``SparkFiles.get``."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encoded(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The documents with ``token_ids`` (int array) in place of ``text``; a null text has none."""
    name = share_file(documents.sparkSession, tokenizer_path)

    def start() -> Callable[[list[str | None]], dict[str, list]]:
        coder = BytePairs(SparkFiles.get(name))
        return lambda texts: {"token_ids": [coder.encode(t or "").view(np.int32) for t in texts]}

    keep = [c for c in documents.columns if c not in ("text", "token_ids")]
    return map_texts(documents, keep, {"token_ids": ("array<int>", pa.list_(pa.int32()))}, start)


def byte_pair_report(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document row: doc_id, n_tokens, and digests of its ids (32-bit little-endian) and of the text decoded from them."""
    name = share_file(documents.sparkSession, tokenizer_path)

    def start() -> Callable[[list[str | None]], dict[str, list]]:
        coder = BytePairs(SparkFiles.get(name))

        def report(texts: list[str | None]) -> dict[str, list]:
            ids = [coder.encode(t or "") for t in texts]
            return {
                "n_tokens": [len(i) for i in ids],
                "ids_sha256": [hashlib.sha256(i.tobytes()).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(coder.decode(i).encode()).hexdigest() for i in ids],
            }

        return report

    text = ("string", pa.string())
    return map_texts(documents, ["doc_id"], {"n_tokens": ("bigint", pa.int64()), "ids_sha256": text, "decoded_sha256": text}, start)
