"""Shards, spelling variants and the conversation trie against plain versions, on made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from statforge.llm import conversation_trie, sharding, spelling
from statforge.session import new_work_dir


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))


# ---- shards ----------------------------------------------------------------------------------------

def test_schedule_takes_the_largest_first():
    sizes = {"a": 7, "b": 7, "c": 6, "d": 5, "e": 4, "f": 3}
    assert sharding.schedule(sizes, 3) == {"a": 0, "b": 1, "c": 2, "d": 2, "e": 0, "f": 1}


@pytest.fixture(scope="module")
def sized_texts(spark):
    r = random.Random(3)
    texts = ["x" * r.randrange(400) for _ in range(300)] + ["the same text"] * 150 + [None, "", "é" * 50, "y" * 3000]
    rows = [(k, t, k, "s") for k, t in enumerate(texts)] + [(None, "no id", 0, "s"), (None, "no id", 0, "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, bundle string")


def test_shards(sized_texts):
    texts = {(r["doc_id"], r["text"]) for r in sized_texts.collect()}
    got = sharding.shard_report(sized_texts, 4).collect()
    assert len(got) == sized_texts.count()
    sizes = {i: len((t or "").encode()) + 1 for i, t in texts if i is not None}
    assert {r["doc_id"]: r["size"] for r in got if r["doc_id"] is not None} == sizes
    assert {r["doc_id"]: r["text_crc32"] for r in got} == {i: zlib.crc32((t or "").encode()) for i, t in texts}
    shard_of = defaultdict(set)
    for r in got:
        shard_of[r["text_crc32"]].add(r["shard"])
    assert all(len(s) == 1 for s in shard_of.values())
    loads, slots = Counter(), defaultdict(list)
    for r in got:
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append((r["slot"], r["doc_id"] is not None, r["doc_id"] or 0))
    assert max(loads.values()) - min(loads.values()) < 20
    for places in slots.values():
        places.sort()
        assert [p[0] for p in places] == list(range(len(places)))
        assert [p[1:] for p in places] == sorted(p[1:] for p in places)


def test_written_shards_keep_every_column(spark, sized_texts):
    folder = os.path.join(new_work_dir(spark, "shards"), "out")
    sharding.write_shards(sized_texts, folder, 4)
    back = spark.read.parquet(folder)
    assert in_order(back.select(*sized_texts.columns).collect()) == in_order(sized_texts.collect())
    assert back.select("shard_").distinct().count() == 4


def test_shards_of_nothing(spark):
    assert sharding.shard_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


# ---- spelling --------------------------------------------------------------------------------------

def plain_variants(words):
    counts = Counter(w for w in words if w is not None)
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))

    others = {w: [x for x in known if near(w, x)] for w in known}
    best = {w: min(o, key=lambda x: (-known[x], x)) for w, o in others.items() if o}
    form = {w: b for w, b in best.items() if known[b] >= 2 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return [(w, form.get(w), root(w), n, len(others[w]), known.get(form.get(w))) for w, n in known.items()]


def test_words_of_texts(spark):
    rows = [(1, "Ünder the ÉTÉ-Tree, x2y"), (2, None), (3, ""), (4, "łódź÷2")]
    got = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Ü, É and the rest beyond A-Z keep their case; ÷ lies among the letters' code points.
    assert in_order(got) == in_order([(1, "Ünder"), (1, "the"), (1, "ÉtÉ"), (1, "tree"), (1, "x"), (1, "y"), (4, "ód"), (4, "÷")])


def test_variants(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", 8)  # so that several rounds are needed, and filters are dense
    r = random.Random(5)
    words = []
    for _ in range(150):
        word = "".join(r.choice("abcéÿ") for _ in range(r.randrange(4, 9)))
        words += [word] * r.randrange(1, 60)
        for _ in range(4):
            k = r.randrange(len(word))
            words += [word[:k] + r.choice(["", "a", "é", "zz"]) + word[k + 1:]] * r.randrange(1, 12)
    words += ["aabaa"] * 3 + ["aaabaa"] * 6 + ["aaaabaa"] * 12 + ["x" * 3000] * 3 + ["x" * 2999] * 6 + [None, ""]
    got = spelling.variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert in_order(got.collect()) == in_order(plain_variants(words))


def test_variants_of_nothing(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []


# ---- conversations ---------------------------------------------------------------------------------

def plain_trie(rows, branches):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    heads = {c: (base, head) for c, base, head in branches}
    members, length = defaultdict(list), {}
    for c, turns in own.items():
        base, head = heads.get(c, (c, 0))
        whole = own.get(base, [])[:head] + turns[head:]
        length[c] = len(whole)
        for depth in range(len(whole) + 1):
            members[tuple(whole[:depth])].append(c)
    children, leaves, saved = defaultdict(list), {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    ends = {n: ",".join(str(c) for c in sorted(m) if length[c] == len(n)) for n, m in members.items()}
    return [
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    ]


TURNS = "conv_id long, turn int, role string, text string, depth int"


def test_prefix_trie(spark):
    r = random.Random(8)
    # Made-up chat turns from a small stock, so that conversations share beginnings.
    rows = [
        (c, t, "user" if t % 2 == 0 else "assistant", r.choice(["yes", "no idea", "tell  me\tmore", ""]))
        for c in range(-3, 120) for t in range(r.randrange(1, 6))
    ]
    rows += [(500, t, None, f"turn {t % 7}") for t in range(900)]  # runs over several tasks
    rows += [(7, None, None, "first"), (7, 0, "user", "yes"), (8, 0, None, None), (8, 0, None, None), (None, 0, "user", "lost")]
    branches = [(c, c // 10 * 10, c % 4) for c in range(120)] + [(-1, 999, 2), (-2, 500, 850), (500, 3, 1)]
    frame = spark.createDataFrame([(*row, 9) for row in rows], TURNS).repartition(6)
    got = conversation_trie.prefix_trie(frame, spark.createDataFrame(branches, "conv_id long, base_id long, head int"))
    assert in_order(got.collect()) == in_order(plain_trie(rows, branches))


def test_ends_of_many_copies(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 10)
    rows = [(c, 0, "user", "same") for c in range(-25, 300, 3)]
    frame = spark.createDataFrame([(*row, 9) for row in rows], TURNS)
    got = conversation_trie.prefix_trie(frame, spark.createDataFrame([], "conv_id long, base_id long, head int"))
    assert in_order(got.collect()) == in_order(plain_trie(rows, []))


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, base_id long, head int")
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS), none).collect() == []
