"""Benchmark items in documents, found by their templates.

Numbers, units after them and capitalised words become typed placeholders, so a question whose
figures or people were changed keeps its template, whatever text stands before it. Windows of template words are
hash-joined with those of the benchmark. What then tells a re-parameterised question from a
look-alike is whether its slots are filled consistently: where the item repeats a value, the
document must repeat one too, and different values must stay different. Where they are not,
only what stands there word for word counts.

A long item is also found by a part of it: a run of words that is too long to be chance.

Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.plans.output import write_table
from sparkmine.sources.catalog import bounded_broadcast

WINDOW_WORDS = 8
SHARE = 0.5
LEAST_PLAIN_WORDS = 4
LEAST_WORDS = 3
RUN_WORDS = 13
LEAST_SAME_WORDS = 7

NUMBER, UNIT, NAME = "#", "~", "@"
UNITS = "%|°c|°f|mm|cm|m|km|g|kg|mg|l|ml|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|usd|eur"

# Words that are no names where they open a sentence: question words, articles and the like.
OPENERS = (
    "A|An|And|At|But|Does|Each|Every|Find|For|From|He|How|I|If|In|Is|It|On|She|The|Then|There|They|This|To|We|What|When|Where|Which|Who|Why|You"
    "|Das|Der|Die|Ein|Eine|Er|Es|Im|Ist|Sie|Und|Wann|Warum|Was|Welche|Welcher|Welches|Wenn|Wer|Wie|Wo"
    "|Ce|Combien|Comment|Elle|Est|Et|Il|La|Le|Les|Où|Pourquoi|Quand|Que|Quel|Quelle|Qui|Si|Un|Une"
    "|Cuando|Cuándo|Cuánto|Cuántos|Cuántas|Cuál|Cómo|Dónde|El|En|Los|Las|Por|Qué|Quién|Una|Y"
)
# A capitalised word. Words all in capitals stay plain next to another on their line, as that is emphasis.
NAMES = (
    rf"(?=\p{{Lu}})(?<![\p{{L}}\d'-])(?!(?:{OPENERS})(?![\p{{L}}'-]))"
    r"(?!\p{Lu}{2,},? \p{Lu}{2})(?!(?<=\p{Lu}{2},? )\p{Lu}{2,}(?!\p{L}))[\p{L}'-]+"
)


def _spaced(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\n\t\r\x0B\f]", " ")


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def words(text: Column) -> Column:
    """The words of a text as they stand, one for each word of its template."""
    return _split(_spaced(text))


def template(text: Column) -> Column:
    """The words of a text in lower case, without marks around them, with placeholders for slots."""
    named = _spaced(F.regexp_replace(text, NAMES, NAME))
    numbered = F.regexp_replace(named, r"[$€£+-]*\d+(?:[.,:/]\d+)*", NUMBER)
    united = F.regexp_replace(F.lower(numbered), rf"(# ?)(?:{UNITS})(?![\p{{L}}\d])", f"$1{UNIT}")
    return _split(F.regexp_replace(united, r"[.,;:!?)\"](?<=[^ ].)[.,;:!?)\"]*(?= |$)|[(\"](?<=(?:^| ).)[(\"]*(?=[\p{L}\d#@])", ""))


def _windows_of(template_words: Column, size: int) -> Column:
    last = F.size(template_words) - size
    hashes = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.lit(size), F.slice(template_words, i, F.lit(size))))
    found = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    return F.when(last >= 0, found).otherwise(F.array().cast("array<struct<hash:bigint,place:int>>"))


def _windows(template_words: Column, sizes: list[int]) -> Column:
    """Structs of a hash and the place of every window of one of ``sizes`` words."""
    return F.concat(*(_windows_of(template_words, size) for size in sizes))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, share: float = SHARE, window: int = WINDOW_WORDS) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds an item or a telling part of it.

    That is at least ``share`` of the item's windows, or RUN_WORDS words in a row of which
    LEAST_SAME_WORDS are the same and the others fill slots. Also returns the share held and ``changed_slots``, how many slots hold other values than in the
    item. Items shorter than a window count as one window. Windows with fewer than
    LEAST_PLAIN_WORDS plain words say nothing and are not used. An item that has no others is
    found only word for word, with the same values in its slots, and not at all if it has
    fewer than LEAST_WORDS words: "Yes" or "7" in a document tells nothing.
    Null and empty texts match nothing, repeated rows are reported once, and an empty benchmark
    or corpus gives an empty result.
    """
    # Text in capitals does not show its names, so items are also sought as they read in capitals.
    forms = F.explode(F.array(*(F.struct(F.lit(c).alias("capitals"), t.alias("text")) for c, t in ((False, F.col("text")), (True, F.upper("text"))))))
    both = benchmark.select("item_id", forms.alias("form")).select(F.struct("item_id", F.col("form.capitals").alias("capitals")).alias("item_id"), "form.text")
    items = both.select("item_id", template(F.col("text")).alias("item_template"), words(F.col("text")).alias("item_words"))
    items = write_table(items.where(F.size("item_template") >= LEAST_WORDS).dropDuplicates(["item_id"]), "benchmark_templates")
    size = F.least(F.size("item_template"), F.lit(window))
    sizes = sorted(r[0] for r in items.select(size).distinct().collect()) or [window]  # at most ``window`` numbers
    of_size = F.concat(*(F.when(size == s, _windows(F.col("item_template"), [s])).otherwise(F.array().cast("array<struct<hash:bigint,place:int>>")) for s in sizes))
    plain = F.size(F.filter(F.slice("item_template", F.col("at.place") + 1, size), lambda w: ~w.isin(NUMBER, UNIT, NAME)))
    keys = items.select("item_id", "item_template", F.explode(of_size).alias("at")).select("item_id", F.col("at.hash").alias("hash"), F.col("at.place").alias("item_place"), plain.alias("plain"))
    most = keys.groupBy("item_id").agg(F.max("plain").alias("most"))
    keys = keys.join(most, "item_id").where(F.col("plain") >= F.least("most", F.lit(LEAST_PLAIN_WORDS)))
    keys = keys.select("item_id", "hash", "item_place", (F.col("most") < LEAST_PLAIN_WORDS).alias("verbatim"))
    keys = write_table(keys, "benchmark_windows")

    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = texts.select("doc_id", template(F.col("text")).alias("template")).select("doc_id", F.explode(_windows(F.col("template"), sizes)).alias("at"))
    matches = found.select("doc_id", F.col("at.hash").alias("hash"), F.col("at.place").alias("place")).join(bounded_broadcast(keys), "hash")
    runs = matches.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(F.collect_set("item_place").alias("places"), F.first("verbatim").alias("verbatim"))
    runs = write_table(runs, "template_matches")

    matched = texts.join(runs, "doc_id", "left_semi").select("doc_id", template(F.col("text")).alias("template"), words(F.col("text")).alias("words"))
    held = matched.join(runs, "doc_id").join(items, "item_id")
    reach = F.least(F.size("item_template"), F.lit(window))
    held = held.withColumn("spots", _spots(reach)).where(F.forall("spots", lambda p: F.get("item_template", p).eqNullSafe(F.get("template", p + F.col("shift")))))
    filled = held.withColumn("slots", F.transform(F.filter("spots", _is_slot), _values))
    kinds = [F.size(F.array_distinct(c)) for c in ("slots", "slots.item", "slots.document")]
    differing = F.filter("spots", lambda p: _is_slot(p) & (_values(p)["item"] != _values(p)["document"]))
    consistent = (kinds[0] == kinds[1]) & (kinds[0] == kinds[2]) & ~(F.col("verbatim") & (F.size(differing) > 0))
    filled = filled.withColumns({"consistent": consistent, "differing": differing})
    literal = F.filter("places", lambda p: ~F.exists("differing", lambda d: d.between(p, p + reach - 1)))
    counted = filled.withColumn("places", F.when(F.col("consistent"), F.col("places")).otherwise(literal)).withColumn("spots", F.array_sort(_spots(reach)))
    same = counted.withColumn("same", F.transform("spots", lambda p: ~F.array_contains("differing", p)))
    totals = keys.groupBy("item_id").agg(F.countDistinct("item_place").alias("total"))
    return (
        same.select("doc_id", "item_id", F.explode("places").alias("item_place"), F.when(F.col("consistent"), F.size("differing")).otherwise(0).alias("changed"), _has_run().alias("run"))
        .groupBy("doc_id", "item_id")
        .agg(F.countDistinct("item_place").alias("n_windows"), F.min("changed").cast("int").alias("changed_slots"), F.max("run").alias("run"))
        .join(totals, "item_id")
        .where((F.col("n_windows") >= share * F.col("total")) | F.col("run"))
        .select("doc_id", "item_id.item_id", (F.col("n_windows") / F.col("total")).alias("share"), "changed_slots")
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"), F.min_by("changed_slots", -F.col("share")).alias("changed_slots"))
    )


def _spots(reach: Column) -> Column:
    """The places of all item words in the windows at ``places``."""
    return F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + reach - 1))))


def _is_slot(place: Column) -> Column:
    return F.get("item_template", place).isin(NUMBER, UNIT, NAME)


def _values(place: Column) -> Column:
    """What the item and the document have at a place of the item."""
    return F.struct(_bare(F.get("item_words", place)).alias("item"), _bare(F.get("words", place + F.col("shift"))).alias("document"))


def _has_run() -> Column:
    """Whether RUN_WORDS of the sorted ``spots`` follow each other, with enough of them the ``same``."""

    def starts(place: Column, i: Column) -> Column:
        whole = F.get("spots", i + RUN_WORDS - 1) == place + RUN_WORDS - 1
        return F.coalesce(whole, F.lit(False)) & (F.size(F.filter(F.slice("same", i + 1, F.lit(RUN_WORDS)), lambda s: s)) >= LEAST_SAME_WORDS)

    return F.size(F.filter("spots", starts)) > 0


def _bare(word: Column) -> Column:
    return F.regexp_replace(word, r"^[(\"]+|[.,;:!?)\"]+$", "")
