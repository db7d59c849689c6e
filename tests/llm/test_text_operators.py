"""Text operators against plain versions of what they promise, on small made-up rows with odd ones among them."""

import hashlib
import math
import os
import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from statforge.llm import (
    byte_pairs,
    decontamination,
    near_duplicates,
    personal_data,
    pseudo_likelihood,
    repeated_passages,
    token_files,
    toxicity,
)
from statforge.session import new_work_dir

DOCS = "doc_id long, text string, lang string, score double"
LOWER = str.maketrans(decontamination.UPPER, decontamination.UPPER.lower())


def text(seed, n, vocabulary=3000):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    shared = text(1, 60)
    made = [text(k, 80) for k in range(10, 16)]
    made += [made[0], f"{text(20, 30)} {shared} {text(21, 30)}", f"{text(22, 5)}, {shared.upper()}! {text(23, 9)}"]
    made += [made[1].replace(" ", "\n", 1), None, "", " \t ", "é ÉTÉ", text(30, 20_000), text(31, 49)]
    return [(k, t, "en", 0.5) for k, t in enumerate(made)] + [(0, made[0], "en", 0.5), (None, made[2], None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def same(got, expected):
    return sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_decontamination(spark, documents, rows):
    items = [(7, " ".join(rows[3][1].split()[5:30])), (8, "ÉTÉ"), (9, None), (10, "..."), (7, "été É"), (11, rows[7][1][:300].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))

    expected = []
    for doc, t, *_ in rows:
        own, hit, found = words(t), set(), set()
        for item, it in items:
            w = words(it)
            n = min(10, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
            for k in range(len(own) - n + 1) if w else ():
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((doc, len(own), len(hit), len(found), digest, bool(hit)))
    assert same(decontamination.contamination_report(documents, benchmark).collect(), expected)
    by_slices = decontamination.contamination(documents, benchmark, slice_rows=7)
    assert sorted(r["n_hit"] for r in by_slices.collect()) == sorted(e[2] for e in expected)
    clean = decontamination.clean_documents(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == sum(not e[5] for e in expected)
    cut = decontamination.without_passages(documents, benchmark)
    assert cut.count() == len(rows)
    assert not decontamination.contamination_report(cut, benchmark).where("contaminated").count()
    nothing = decontamination.contamination_report(documents, benchmark.limit(0))
    assert nothing.count() == len(rows) and not nothing.where("contaminated").count()
    assert decontamination.contamination_report(documents.limit(0), benchmark).count() == 0


def plain_print(t):
    words = (t or "").encode().lower().split()
    h = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates(spark, documents, rows):
    prints = [plain_print(t) for _, t, *_ in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a, p in enumerate(prints):
            for b, q in enumerate(prints):
                if (p ^ q).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    smallest = {r: min(d for k, (d, *_) in enumerate(rows) if root[k] == r and d is not None) for r in set(root)}
    expected = [(d, format(p, "016x"), smallest[r]) for (d, *_), p, r in zip(rows, prints, root, strict=True)]
    assert same(near_duplicates.near_duplicate_report(documents).collect(), expected)
    kept = near_duplicates.one_of_each_group(documents)
    assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(smallest.values())
    assert near_duplicates.near_duplicate_report(documents.limit(0)).count() == 0


def test_long_posting_lists_link_as_short_ones_do(monkeypatch):
    r = np.random.default_rng(0)
    own = np.unique(np.uint64(0xABCDEF0123000000) + np.array([sum(1 << int(b) for b in set(r.integers(0, 24, r.integers(0, 9)))) for _ in range(900)], np.uint64))
    short = near_duplicates.linked(own, (3, 4, 5, 6, 7))
    monkeypatch.setattr(near_duplicates, "PAIRWISE", 1)
    assert np.array_equal(short, near_duplicates.linked(own, (3, 4, 5, 6, 7)))


def test_components_of_long_chains(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (103, 101)]
    found = dict(map(tuple, near_duplicates.components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert len(found) == 44 and {found[k] for k in range(41)} == {found[0]} and found[100] == found[103] != found[0]


def plain_spans(t):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", t):
        d = [int(c) for c in m[0] if c.isdigit()]
        if 13 <= len(d) <= 19 and sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(d[::-1])) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", t) if 9 <= sum(map(str.isdigit, m[0])) <= 15]


def test_personal_data(spark):
    r = random.Random(3)
    for _ in range(20_000):
        t = "".join(r.choice("a@.1234567890+- (@.é_%") for _ in range(r.randint(0, 40)))
        assert personal_data.base_spans(t) == plain_spans(t)
    # Made-up data: a test card number, a documentation account number and address.
    t = "Card 4111 1111 1111 1111, IBAN GB82 WEST 1234 5698 7654 32, call 555 123 4567 or a.b@example.com. Score 555 123 4567"
    assert [s[0] for s in personal_data.spans(t)] == ["email", "card", "iban", "local_phone"]
    assert personal_data.redact(t) == "Card [CARD], IBAN [IBAN], call [LOCAL_PHONE] or [EMAIL]. Score 555 123 4567"
    docs = spark.createDataFrame([(1, t, 5), (2, None, 0), (None, "", 0)], "doc_id long, text string, n_chars int")
    report = {x["doc_id"]: x for x in personal_data.personal_data_report(docs).collect()}
    assert (report[1]["n_email"], report[1]["n_card"], report[2]["n_ip"], report[None]["spans"]) == (1, 1, 0, "")
    out = {x["doc_id"]: x for x in personal_data.redacted(docs).collect()}
    assert out[1]["n_chars"] == len(out[1]["text"]) and out[2]["text"] is None
    assert personal_data.base_spans("9" * 200_000 + "@" + "a" * 200_000) == []


def test_account_numbers_among_capitals_and_numbers():
    # Made-up payment lines around documentation account numbers.
    account, spaced = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    for t in ("{} BIC COBADEFFXXX", "{} 500 EUR", "REF AB12 {} XY", "AB12 CD34 EF56 {}", "{0} {0} 7"):
        for own in (account, spaced):
            assert personal_data.redact(t.format(own)) == t.format("[IBAN]")
    assert not [*personal_data.accounts(account + "1")] and not [*personal_data.accounts(account[:-1] + "1 BIC")]


def test_byte_pairs(spark, documents, rows, tokenizer_path):
    library, own, r = Tokenizer.from_file(tokenizer_path), byte_pairs.BytePairs(tokenizer_path), random.Random(4)
    parts = ["<|endoftext|>", "<|start", "'s", "'LL", "x", " ", "\x1c", "\x85", "é", "Σ", "İ", "ﬁ", "1", "½", "中", "👍", "don't", "\n\n", "ß", "||"]
    for _ in range(3000):
        t = "".join(r.choice([*parts, chr(r.randint(32, 0x2FFF))]) for _ in range(r.randint(0, 9)))
        ids = library.encode(t, add_special_tokens=False).ids
        assert own.encode(t).tolist() == ids
        assert own.decode(own.encode(t)) == library.decode(ids, skip_special_tokens=False)
    found = {x["doc_id"]: x["token_ids"] for x in byte_pairs.encoded(documents, tokenizer_path).collect()}
    assert found[14] == library.encode(rows[14][1], add_special_tokens=False).ids and found[10] == found[11] == []


def test_token_files(spark, documents, rows, tokenizer_path):
    r = np.random.default_rng(5)
    for _ in range(200):
        ids = r.integers(0, 1 << r.integers(1, 33), r.integers(1, 5000)).astype(np.uint32)
        assert np.array_equal(token_files.unpack_block(b"xx" + token_files.pack_block(ids), 2), ids)
    path = new_work_dir(spark, "t-ids") + "/ids"
    token_files.write_token_files(documents, tokenizer_path, path)
    library, start, expected = Tokenizer.from_file(tokenizer_path), 0, []
    for doc, t, *_ in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0)):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert same(token_files.read_token_files(spark, path).collect(), expected)


def test_repeated_passages(spark, documents, rows):
    cut = [repeated_passages.words(t) for _, t, *_ in rows]
    where = {}
    for k, w in enumerate(cut):
        for at in range(len(w) - 49):
            where.setdefault(tuple(w[at : at + 50]), set()).add(k)
    expected = []
    for k, w in enumerate(cut):
        hit = {x for at in range(len(w) - 49) if len(where[tuple(w[at : at + 50])]) > 1 for x in range(at, at + 50)}
        if hit:
            expected.append((rows[k][0], len(w), len(hit)))
    found = repeated_passages.repeated_passages(documents)
    assert len(expected) > 4 and same(found.select("doc_id", "n_words", "n_repeated").collect(), expected)
    assert repeated_passages.repeated_passages(documents.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [20, 200_000])
def test_passages_whose_partners_are_not_next_to_them(spark, monkeypatch, largest):
    """Hundreds of different texts share their middle; most partners of a passage aren't next to it in sorted order."""
    monkeypatch.setattr(repeated_passages, "LARGEST", largest)
    pick = random.Random(5)
    middle, sides = text(1, 20).split(), [text(n, 30).split() for n in range(2, 12)]
    rows, cut = [], []
    for doc_id in range(300):
        left, right = pick.choice(sides), pick.choice(sides)
        own = [f"l{doc_id}", *left[pick.randrange(20):], *middle, *right[:pick.randrange(10, 30)], f"r{doc_id}"]
        rows.append((doc_id, " ".join(own)))
        cut.append([w.lower() for w in own])
    where = {}
    for doc_id, own in enumerate(cut):
        for at in range(len(own) - 49):
            where.setdefault(tuple(own[at : at + 50]), set()).add(doc_id)
    expected = []
    for doc_id, own in enumerate(cut):
        hit = {k for at in range(len(own) - 49) if len(where[tuple(own[at : at + 50])]) > 1 for k in range(at, at + 50)}
        if hit:
            expected.append((doc_id, len(own), len(hit)))
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert len(expected) > 50 and same(found.select("doc_id", "n_words", "n_repeated").collect(), expected)


def test_passages_repeated_within_one_text_only(spark):
    """Texts hold a passage twice; of the texts that share words with them, few hold fifty of these in a row."""
    rows = []
    for k in range(0, 300, 3):
        passage = text(k, 60).split()
        rows.append((k, " ".join([text(k + 1000, 40), *passage, text(k + 2000, 40), *passage, text(k + 3000, 40)])))
        rows.append((k + 1, " ".join([text(k + 4000, 40), *passage[5:54], text(k + 5000, 40)])))
        if k % 4 == 0:
            rows.append((k + 2, " ".join([text(k + 6000, 40), *passage[3:56], text(k + 7000, 40)])))
    where = {}
    cut = [(k, t.split()) for k, t in rows]
    for k, w in cut:
        for at in range(len(w) - 49):
            where.setdefault(tuple(w[at : at + 50]), set()).add(k)
    expected = []
    for k, w in cut:
        hit = {x for at in range(len(w) - 49) if len(where[tuple(w[at : at + 50])]) > 1 for x in range(at, at + 50)}
        if hit:
            expected.append((k, len(w), len(hit)))
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len(expected) == 50 and same(found.select("doc_id", "n_words", "n_repeated").collect(), expected)


def test_marginals_equal_enumeration():
    r = np.random.default_rng(6)
    lengths, move = r.integers(0, 6, 9), r.normal(size=(2, 2))
    score, expected, at = r.normal(size=lengths.sum()) * 3, [], 0
    for n in lengths.tolist():
        states = [[k >> t & 1 for t in range(n)] for k in range(1 << n)]
        weight = np.exp([sum(score[at + t] * s[t] for t in range(n)) + sum(move[s[t], s[t + 1]] for t in range(n - 1)) for s in states])
        expected += (weight @ np.array(states, float).reshape(len(states), n) / weight.sum()).tolist()
        at += n
    assert np.allclose(toxicity.marginals(score, lengths, move), expected)


def test_toxicity_on_held_out_documents(spark):
    # Made-up words: "grub" with any ending is the insult.
    r = random.Random(7)
    docs = [(k, " ".join([text(k, 40), *([f"grub{r.randrange(90)}"] * (k % 4 == 0)), text(-k, 20)])) for k in range(1200)]
    documents = spark.createDataFrame([*docs, (None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(1200)] + [(7, None)], "doc_id long, toxic int")
    report = toxicity.toxicity_report(documents, labels).collect()
    assert len(report) == 1202 and all(0 <= x["score"] <= 1 for x in report)
    held = [x for x in report if x["held_out"] and x["doc_id"] < 1200]
    assert len(held) > 200 and np.mean([x["predicted"] == (x["doc_id"] % 4 == 0) for x in held]) > 0.98
    told = next(x for x in held if x["predicted"])
    assert dict(docs)[told["doc_id"]][told["toxic_spans"][0]["start"] :].startswith("grub")
    kept = toxicity.accepted(documents, labels)
    assert kept.columns == documents.columns and 890 < kept.count() < 915


def test_pseudo_likelihood_prefers_texts_in_order(spark):
    r = random.Random(8)
    follow = {a: r.sample("abcdefghij", 2) for a in "abcdefghij"}
    ordered, mixed = [], []
    for k in range(1000):
        line = ["a"]
        for _ in range(60):
            line.append(r.choice(follow[line[-1]]))
        ordered.append((k, " ".join(line)))
        mixed.append((k, " ".join(r.sample(line, len(line)))))
    schema = "doc_id long, text string"
    model = pseudo_likelihood.train(spark.createDataFrame([*ordered, (-1, None)], schema))
    mean = lambda rows: pseudo_likelihood.score(spark.createDataFrame(rows, schema), model).agg({"per_word": "avg"}).first()[0]
    assert mean(ordered) > mean(mixed) + 1
    empty = pseudo_likelihood.score(spark.createDataFrame([(1, None)], schema), model).first()
    assert (empty["n_words"], empty["log_likelihood"], empty["per_word"]) == (0, 0.0, None)


@pytest.mark.parametrize("common", [0, 1])
def test_pseudo_likelihood_knows_how_frequent_every_word_is(spark, monkeypatch, common):
    """Words that share a symbol differ by their counts, whether those go to all tasks or are joined in."""
    monkeypatch.setattr(pseudo_likelihood, "COMMON", common)
    lines = [" ".join(f"top{k}" for k in range(pseudo_likelihood.FREQUENT))] * 30 + ["harbour"] * 20 + ["xxour"]
    schema = "doc_id long, text string"
    model = pseudo_likelihood.train(spark.createDataFrame(list(enumerate(lines)), schema))
    asked = spark.createDataFrame([(1, "harbour"), (2, "xxour"), (3, "yyour"), (3, "yyour")], schema)
    found = sorted((r["doc_id"], r["log_likelihood"]) for r in pseudo_likelihood.score(asked, model).collect())
    assert found[0][1] - found[1][1] == pytest.approx(np.log(20)) and found[1][1] == found[2][1] == found[3][1]


def test_pseudo_likelihood_learns_from_every_word(spark):
    """The eighth word of each text of eight follows from the seventh."""
    start, schema = "one two three four five six ", "doc_id long, text string"
    lines = [(k, start + random.Random(k).choice(["p left", "q right"])) for k in range(10_000)]
    model = pseudo_likelihood.train(spark.createDataFrame(lines, schema))
    asked = [(k, start + end) for k, end in enumerate(["p left", "p right", "q right", "q left"])]
    found = {x["doc_id"]: x["log_likelihood"] for x in pseudo_likelihood.score(spark.createDataFrame(asked, schema), model).collect()}
    assert found[0] > found[1] + 2 and found[2] > found[3] + 2
    for passes in (1, 2, 3):
        parts = [pseudo_likelihood.masked(np.array([0, 1, 5, 2]), k, passes) for k in range(passes)]
        assert np.sum(parts, 0).tolist() == [1] * 8


def test_pseudo_likelihood_equals_a_plain_computation(spark):
    """The network's log-probabilities word by word, and its gradient by small changes of the weights."""
    pl, r = pseudo_likelihood, np.random.default_rng(3)
    size, width = 11, 4
    model = pl.Model({f"w{k}": k for k in range(size)}, np.zeros(size), r.normal(0, 1, sum(map(math.prod, pl.shapes(size)))), {}, None)
    w = model.parts(model.weights)

    def chance(symbol, around):
        h = [math.tanh(sum(w.table[s][a][d] for s, a in enumerate(around)) + w.bias[d]) for d in range(pl.HIDDEN)]
        lift = lambda out, bias: [math.exp(sum(x * y for x, y in zip(h, row, strict=True)) + b) for row, b in zip(out, bias, strict=True)]
        groups, first = lift(w.groups, w.group_bias), symbol // width * width
        within = lift(w.out[first : first + width], w.out_bias[first : first + width])
        return groups[symbol // width] / sum(groups) * within[symbol - first] / sum(within)

    target, around = r.integers(0, size, 60), r.integers(0, size + 1, (4, 60))
    assert sum(chance(k, around[:, 0]) for k in range(size)) == pytest.approx(1)
    wanted = [math.log(chance(t, around[:, k])) for k, t in enumerate(target)]
    assert pl.log_probabilities(model, target, around) == pytest.approx(wanted)
    found = pl.gradient(model, model.weights, target, around)
    for k in range(0, len(found), 7):
        ends = []
        for change in (1e-5, -1e-5):
            moved = model.weights.copy()
            moved[k] += change
            ends.append(-pl.log_probabilities(replace(model, weights=moved), target, around).sum())
        assert found[k] == pytest.approx((ends[0] - ends[1]) / 2e-5, abs=1e-5)


def test_pseudo_likelihood_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert pseudo_likelihood.train_and_score(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b"), (1, None), (1, ""), (2, "a"), (2, "a")]
    found = [tuple(r) for r in pseudo_likelihood.train_and_score(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(r[:2] for r in found if r[0]) == [(1, 0), (1, 0), (2, 1), (2, 1)] and len(found) == 5
    assert all(r[2:] == (0.0, None) if r[1] == 0 else r[2] < 0 for r in found)


def test_toxic_spans_after_letters_that_grow_in_lower_case():
    """In lower case, "İ" is two characters; spans count those of the text as it is."""
    field = toxicity.Field({"=grub": 9.0}, -4.0, np.zeros((2, 2)), np.zeros(3))
    assert len("İİ grub".lower()) == 9 and toxicity.lower("İİ GRUB É") == "İİ grub é"
    assert field.emission("grub") > 0


def test_pieces_of_a_batch(tokenizer_path):
    """Pieces encode to what their text does, with any characters between white space of all kinds."""
    library, own, r = Tokenizer.from_file(tokenizer_path), token_files.Encoder(tokenizer_path), random.Random(9)
    some = [*" \n\t\x85\xa0\u1680\u2003\u2028\u3000", "\x1c", "\u200b", *"aBcS.,!'’-=<>|\"0123éÉÿ×÷µß中İΣ½", "\u0301", "\u0338", "'s", "'LL", "n't", "<|endoftext|>", "<|ENDOFTEXT|>", "<|"]
    for _ in range(1500):
        texts = ["".join(r.choice(some) for _ in range(r.randrange(14))) for _ in range(r.randrange(6))]
        texts.insert(r.randrange(len(texts) + 1), None)
        coded, counts = token_files.cut(pa.array(["x y", *texts])[1:])
        assert counts.sum() == len(coded) and len(counts) == len(texts)
        got = [ids.tolist() for ids in own.encode(pa.array(["x y", *texts])[1:])]
        assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [*token_files.joined(iter([]))] == []
