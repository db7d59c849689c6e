"""Benchmark decontamination: find and remove passages of test items in training documents.

Test items are cut into windows of ten consecutive words. The set of window
hashes is broadcast, every word window of every document probes it where the
document was read, and a hit counts only if the words themselves are equal.
All of it is DataFrame expressions. Only hits and one small row per document
are shuffled, never a text.

The set is broadcast in slices of at most ``SLICE_ROWS`` windows, so its size
has a fixed bound; a larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.llm.tables import UPPER, hex_digest, text_key, unused
from statforge.plans.staging import stage

WINDOW = 10
#: Windows in one broadcast set: about 200 MB at ten words each.
SLICE_ROWS = 1_000_000

#: A word is ASCII letters and digits and everything beyond ASCII; this is what stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, with A-Z (and no other letter) lower-cased; none for a null."""
    text = F.coalesce(text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), BETWEEN), "")


def _hash(gram: Column, size: int) -> Column:
    return F.xxhash64(*[gram[str(k)] for k in range(size)])


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(hash, words, size, items), one row per different window with the ids of its items; short items are one window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(WINDOW))
    cut = items.select(
        "item_id",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.slice("w", i, size))).alias("words"),
    )
    parts = [F.get("words", F.lit(k)) for k in range(WINDOW)]  # nulls, which a hash passes over, after a short window
    return cut.groupBy("words").agg(F.collect_set("item_id").alias("items")).select(
        F.xxhash64(*parts).alias("hash"), "words", F.size("words").alias("size"), "items"
    )


def contamination(documents: DataFrame, benchmark: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """What each document shares with the benchmark.

    Returns one row per document row: doc_id, key (of its text), n_words, n_hit
    (words inside any shared window), hits (position and size of each shared
    window), items (ids of the items they come from, without nulls).

    A null or empty text has no words. Repeated rows each get their row. Equal
    items count by their different ids. An empty benchmark hits nothing. Other
    columns of either table are ignored.
    """
    grams = item_windows(benchmark)
    found = grams.groupBy("size").count().collect()  # at most ten rows
    sizes = sorted((r["size"] for r in found), reverse=True) or [WINDOW]
    slices = max(1, -(-sum(r["count"] for r in found) // slice_rows))
    docs = documents.select("doc_id", text_key(F.col("text")).alias("key"), words(F.col("text")).alias("w"))
    # The words at each position and the nine after it (nulls past the end), side by side.
    shifted = [(F.col("w") if k == 0 else F.slice("w", k + 1, F.size("w"))).alias(str(k)) for k in range(WINDOW)]
    grouped = docs.select("doc_id", "key", F.size("w").alias("n_words"), F.arrays_zip(*shifted).alias("grams"))
    placed = grouped.select("doc_id", "key", "n_words", F.posexplode_outer("grams").alias("at", "g"))
    gram = F.col("g")
    probes = F.array(*[
        F.struct(F.lit(n).alias("size"), F.when(gram[str(n - 1)].isNotNull(), _hash(gram, n)).alias("hash")) for n in sizes
    ])
    placed = placed.select("doc_id", "key", "n_words", "at", "g", F.explode(probes).alias("p")) if len(sizes) > 1 else placed.withColumn("p", probes[0])
    every = None
    for k in range(slices):
        tests = (grams if slices == 1 else grams.where(F.pmod("hash", F.lit(slices)) == k)).select(
            F.col("hash").alias("t_hash"), F.col("words").alias("t_words"), F.col("size").alias("t_size"), "items"
        )
        same = F.slice(F.array(*[gram[str(n)] for n in range(WINDOW)]), 1, F.col("t_size")) == F.col("t_words")
        # The first window of every document stays, hit or not, so that clean documents come out of the same pass.
        first = (F.coalesce("at", F.lit(0)) == 0) & (F.col("p.size") == sizes[0]) & (F.lit(k) == 0)
        rows = (
            placed.join(F.broadcast(tests), (F.col("p.hash") == F.col("t_hash")) & (F.col("p.size") == F.col("t_size")) & same, "left")
            .where(F.col("t_size").isNotNull() | first)
            .select("doc_id", "key", "n_words", "at", F.col("t_size").alias("size"), "items", first.alias("is_first"))
        )
        every = rows if every is None else every.unionByName(rows)
    hit = F.when(F.col("size") > 0, F.struct("at", "size"))
    per_text = every.groupBy("doc_id", "key", "n_words").agg(
        F.count_if("is_first").alias("first_rows"),
        F.array_sort(F.collect_set(hit)).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["end"], h["at"] + h["size"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), h["at"] + h["size"] - F.greatest(a["end"], h["at"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return per_text.select(
        "doc_id", "key", F.col("n_words").cast("long").alias("n_words"), covered.alias("n_hit"), "hits", "items",
        F.explode(F.sequence(F.lit(1).cast("long"), "first_rows")).alias("copy"),
    ).drop("copy")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with their columns as they are."""
    key = unused(documents, "hit_key")
    hit = contamination(documents, benchmark).where("n_hit > 0").select(F.col("key").alias(key)).distinct()
    # Staged, so that its size is known: few keys are sent to the texts, not the texts to them.
    return documents.join(stage(hit, "contaminated"), text_key(documents["text"]) == F.col(key), "left_anti")


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with every shared passage cut out of ``text``.

    A passage goes from its first to its last shared word; what stood around it
    stays. Documents without hits keep their text to the letter.
    """
    key, hits = unused(documents, "hit_key"), unused(documents, "hits")
    hit = (
        contamination(documents, benchmark).where("n_hit > 0")
        .groupBy(F.col("key").alias(key)).agg(F.first("hits").alias(hits))
    )
    gap = F.regexp_extract_all("text", F.lit(BETWEEN), F.lit(0))
    found = F.array_remove(F.split("text", BETWEEN), "")
    # With a gap before the first word, word i is followed by gap i + 1, else by gap i.
    lead = F.when(F.regexp_like("text", F.lit("^" + BETWEEN)), 1).otherwise(0)
    after = lambda i: F.coalesce(F.get(gap, i + lead), F.lit(""))
    n = F.size(found)
    inside = lambda i: F.exists(hits, lambda h: (h["at"] <= i) & (i < h["at"] + h["size"]))
    pieces = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.when(~inside(i), F.concat(F.get(found, i), after(i)))
        .when(inside(i + 1) & (i + 1 < n), F.lit(""))
        .otherwise(after(i)),
    )
    cut = F.concat(F.when(lead == 1, F.get(gap, F.lit(0))).otherwise(""), F.array_join(pieces, ""))
    return documents.join(hit, text_key(F.col("text")) == F.col(key), "left").select(
        *[(F.when(F.col(hits).isNull(), F.col("text")).otherwise(cut).alias("text") if c == "text" else documents[c]) for c in documents.columns]
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated."""
    return contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        hex_digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
