"""Removal of lines that resemble an earlier line: an exact set-similarity join.

A line is the set of its words. Words are ordered from rare to frequent, by counts over the whole
corpus; two sets as similar as asked for must then share one of their first few words (the prefix
filter), at places and with sizes that leave room for the overlap. Each set also has one bit for
every remainder of its word hashes, set where an odd number of words fall. Two sets differ in at
least as many words as bits, which turns away nearly all other pairs before any words are fetched.
The few pairs that pass are verified on their words, and the later line goes.

Lines with equal sets are folded before words are shuffled. That settles the shortest lines,
which a single other word makes too different, so they take no part in the join. Among many variants of one line
most resemble the first, so lines meet the first that shares their smallest or largest word hash
before the join, and there only pairs with a line that is still without a match count.

Only DataFrame functions run.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.columns import unused
from sparkmine.plans.output import write_table
from sparkmine.sources.catalog import bounded_broadcast

PERCENT = 80

# Words are counted in this many slots by their hash. A rare word that shares its slot with a
# frequent one is taken for frequent, which costs a few candidates but loses none.
SLOTS = 1 << 18


def _plain(text: Column) -> Column:
    """Lower case, with spaces for all other white space but line feeds."""
    for mark in "\t\r\x0b\x0c":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.lower(text)


def _slot(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def _frequencies(texts: DataFrame) -> Column:
    """How frequent the words of each slot are in all texts, in steps of doubling, as one array."""
    word = F.explode(F.split(F.replace(_plain(F.col("text")), F.lit("\n"), F.lit(" ")), " ")).alias("word")
    counts = texts.select(word).groupBy(_slot(F.xxhash64("word")).alias("slot")).count()
    # At most SLOTS numbers; as rows they would take a hundred times their size in memory.
    found = counts.select("slot", F.least(F.floor(F.log2("count")), F.lit(31)).cast("int").alias("step")).toArrow()
    steps = np.zeros(SLOTS, np.int32)
    steps[found["slot"].to_numpy()] = found["step"].to_numpy()
    return F.split(F.lit(",".join(map(str, steps.tolist()))), ",").cast("array<int>")


def _hashes(line: Column) -> Column:
    """Hashes of the distinct words of a plain line."""
    hashes = F.array_distinct(F.transform(F.split(line, " "), lambda w: F.xxhash64(w)))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _ranks(hashes: Column, frequencies: Column) -> Column:
    """Word hashes changed and sorted so that they are smaller the rarer the word is."""
    return F.sort_array(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 6) + F.get(frequencies, _slot(h)) * F.lit(2**58)))


def _parities(hashes: Column, half: int) -> Column:
    """64 bits for half of all words: whether an odd number of them have each remainder."""
    def bit(h: Column) -> Column:
        mine = F.shiftright(h, 6).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(1 - half))
        return F.call_function("shiftleft", mine, h.bitwiseAND(F.lit(63)).cast("int"))

    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(bit(h)))


def _line_sets(texts: DataFrame, percent: int, frequencies: Column) -> DataFrame:
    """Per line: doc_id, line_no, two keys of its word set, its size, parities, two word hashes and its rarest words.

    A set shares one of these words with every smaller set that is like it, and with a larger one
    also one of its own first words, which are fewer.
    """
    lines = texts.select("doc_id", F.posexplode(F.split(_plain(F.col("text")), "\n")).alias("line_no", "line"))
    sets = lines.select("doc_id", "line_no", _hashes(F.col("line")).alias("hashes"))
    sets = sets.select("*", _ranks(F.col("hashes"), frequencies).alias("words"), F.size("hashes").alias("size"))
    size = F.col("size")
    first = F.when(100 * size >= percent * (size + 1), size - F.ceil(size * percent / 100) + 1).otherwise(0).cast("int")
    rarest = F.transform(F.slice("words", F.lit(1), first), lambda w: F.shiftright(w, 32).cast("int"))
    return write_table(
        sets.select(
            "doc_id", "line_no", F.xxhash64("words").alias("key"), F.xxhash64(F.lit(1), "words").alias("key2"), "size",
            _parities(F.col("hashes"), 0).alias("bits"), _parities(F.col("hashes"), 1).alias("bits2"), F.array(F.array_min("hashes"), F.array_max("hashes")).alias("ends"), rarest.alias("rarest"),
        ),
        "line_sets",
    )


def _fit(percent: int) -> Column:
    """Whether the sizes and parities of sets a and b allow them to be alike."""
    both = F.col("a.size") + F.col("b.size")
    sizes = 100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    differing = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in ("bits", "bits2"))
    return sizes & ((100 + percent) * differing <= (100 - percent) * both)


def _near_first(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and the first one with the same smallest or largest word hash."""
    ends = sets.select("key", "size", "bits", "bits2", "doc_id", "line_no", F.explode("ends").alias("end"))
    leaders = ends.groupBy("end").agg(F.min(F.struct("doc_id", "line_no", "key", "size", "bits", "bits2")).alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = ends.alias("a").join(leaders.select("end", "b.*").alias("b"), "end")
    return pairs.where((F.col("a.key") != F.col("b.key")) & _fit(percent)).select(F.col("a.key").alias("key"), F.col("b.key").alias("other")).distinct()


def _sharing_rare_words(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets, one of them ``open``, that share one of their rarest words early enough to be alike."""
    words = sets.select("key", "size", "bits", "bits2", "open", F.posexplode("rarest").alias("place", "word"))
    a, b = words.alias("a"), words.alias("b")
    overlap = (F.col("a.size") + F.col("b.size")) * percent
    room = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) * (100 + percent)
    fits = (F.col("a.key") < F.col("b.key")) & (F.col("a.open") | F.col("b.open")) & (room >= overlap) & _fit(percent)
    return a.join(b, (F.col("a.word") == F.col("b.word")) & fits).select(F.col("a.key").alias("key"), F.col("b.key").alias("other")).distinct()


def _similar(pairs: DataFrame, firsts: DataFrame, texts: DataFrame, percent: int, frequencies: Column) -> DataFrame:
    """Verify pairs on the words of their lines; return the keys of the later lines."""
    keys = write_table(pairs, "line_pairs")
    wanted = keys.select("key").unionByName(keys.select(F.col("other").alias("key"))).distinct().join(firsts, "key")
    numbers = write_table(wanted.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted")), "wanted_lines")
    found = texts.join(bounded_broadcast(numbers), "doc_id").withColumn("lines", F.split("text", "\n"))
    found = found.select("doc_id", F.inline(F.transform("wanted", lambda n: F.struct(n.alias("line_no"), F.get("lines", n).alias("line"))))).where("line is not null")
    found = found.select("doc_id", "line_no", _ranks(_hashes(_plain(F.col("line"))), frequencies).alias("words"))
    words = write_table(found.withColumn("key", F.xxhash64("words")), "line_words")
    a, b = words.alias("a"), words.alias("b")
    shared = F.size(F.array_intersect("a.words", "b.words"))
    alike = 100 * shared >= percent * (F.size("a.words") + F.size("b.words") - shared)
    both = keys.join(a, keys["key"] == F.col("a.key")).join(b, keys["other"] == F.col("b.key")).where(alike)
    later = F.struct("a.doc_id", "a.line_no") > F.struct("b.doc_id", "b.line_no")
    return write_table(both.select(F.when(later, F.col("a.key")).otherwise(F.col("b.key")).alias("key")).distinct(), "similar_lines")


def remove_similar_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Drop every line that resembles an earlier one; adds ``n_lines`` and ``n_removed``.

    Lines end at a line feed, and case does not count. Two lines are alike when 100 * shared
    words >= percent * all words of both; earlier means in a document with a smaller doc_id or
    further up in the same one. Lines without words stay. Other columns pass through, and columns
    named n_lines or n_removed are replaced. Null texts stay null with 0 lines; rows without a doc_id stay as they are; rows
    that share one are treated alike.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    frequencies = _frequencies(texts)
    sets = _line_sets(texts, percent, frequencies)
    columns = ["size", "bits", "bits2", "ends", "rarest"]  # equal in equal sets
    firsts = sets.where("size > 0").groupBy("key", "key2").agg(F.min(F.struct("doc_id", "line_no", *columns)).alias("first"))
    firsts = write_table(firsts.select("key", "key2", "first.*"), "first_lines")
    joined = firsts.where(F.size("rarest") > 0)
    near_first = _similar(_near_first(joined, percent), firsts, texts, percent, frequencies).withColumn("similar", F.lit(True))
    marked = joined.join(near_first, "key", "left").withColumn("open", F.col("similar").isNull())
    near_others = _similar(_sharing_rare_words(marked, percent), firsts, texts, percent, frequencies).withColumn("similar", F.lit(True))

    similar = near_first.unionByName(near_others).distinct()
    places = firsts.select("key", "key2", F.col("doc_id").alias("first_doc"), F.col("line_no").alias("first_line"))
    lines = sets.select("doc_id", "line_no", "key", "key2").join(places, ["key", "key2"], "left").join(similar, "key", "left")
    gone = F.coalesce(F.col("similar") | (F.col("doc_id") != F.col("first_doc")) | (F.col("line_no") != F.col("first_line")), F.lit(False))
    marks = lines.select("doc_id", "line_no", gone.cast("int").alias("gone")).repartition("doc_id").groupBy("doc_id", "line_no").agg(F.max("gone").alias("gone"))
    marks = marks.groupBy("doc_id").agg(F.sort_array(F.collect_list(2 * F.col("line_no") + F.col("gone"))).alias("marks"), F.sum("gone").cast("int").alias("n_gone")).where("n_gone > 0")
    marks = bounded_broadcast(write_table(marks, "line_marks"))

    columns = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    marked, gone_lines, n_gone = (unused(documents, c) for c in ("marked_doc", "gone_lines", "n_gone"))
    kept = F.zip_with(F.split("text", "\n"), gone_lines, lambda line, mark: F.when(mark % 2 == 0, line))
    found = documents.select(columns).join(marks.toDF(marked, gone_lines, n_gone), F.col("doc_id") == F.col(marked), "left")
    return found.select(
        *(F.when(F.col(gone_lines).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else F.col(c) for c in columns),
        F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)).alias("n_lines"),
        F.coalesce(n_gone, F.lit(0)).alias("n_removed"),
    )
