"""Learned scores, pseudonyms, benchmark items and the pipeline."""

import os
import re

from pyspark.sql import functions as F

import corpus_pipeline
from sparkmine.llm.decontamination import contaminated_documents
from sparkmine.llm.pseudonyms import pseudonym, pseudonymise
from sparkmine.llm.quality import quality_report
from sparkmine.llm.toxicity import toxicity_report
from sparkmine.sources.tables import read_table


def _accuracy(scored, labels, label):
    joined = scored.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id")
    return joined.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_scores_on_the_held_out_fold(spark, data_root):
    documents, labels = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("documents", "labels"))
    for report, label in ((quality_report, "quality"), (toxicity_report, "toxic")):
        scored = report(documents, labels).cache()
        assert scored.count() == documents.count() and scored.where("score is null or score < 0 or score > 1").isEmpty()
        assert _accuracy(scored, labels, label) > 0.9


def test_scores_without_labels_or_text(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for report in (quality_report, toxicity_report):
        assert report(documents, labels).count() == 3


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers; the card number is a public test number.
    rows = [(1, "card 4111111111111111, +1 (555) 555-0100, 10.0.0.255, 1984-02-29."), (2, "x 4111111111111111 999.1.1.1 2020-13-45"), (3, None), (4, "")]
    found = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    card = found[1].text.split()[1].strip(",")
    digits = [int(d) for d in reversed(card)]
    assert card != "4111111111111111" and len(card) == 16 and card in found[2].text
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert "999.1.1.1 2020-13-45" in found[2].text and found[1].n_values == 4
    assert (found[3].text, found[3].n_values, found[4].text) == (None, 0, "")
    days = spark.range(0, 73170).select(pseudonym(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd"), "key").alias("day"))
    assert days.distinct().count() == 73170


def test_numbers_that_are_not_personal_stay(spark):
    # An order number, a book number and a time in milliseconds, made up for the test.
    text = "order 1234567890123456, book 9783161484101, at 1700000000000"
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string").withColumn("found_values", F.lit("x"))
    found = pseudonymise(documents, "key").first()
    assert (found.text, found.found_values) == (text, "x")


def test_pseudonyms_of_every_spelling(spark):
    # Public test card numbers, and phone numbers and dates made up for the test.
    values = ["4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "+44 20 7946 0958", "+33 1 23 45 67 89", "(555) 123-4567", "555-123-4567", "+49 30 12345678", "+1 (555) 555-0100", "+44 (0)20 7946 0958", "31.12.1999", "12/31/1999", "31/12/1999", "31-12-1999"]
    others = ["1990 1991 1992 1993", "1 2 3 4 5 6 7 8 9 10 11 12 13", "99.99.1999", "3.14"]
    rows = [(i, f"see {v}, then") for i, v in enumerate(values + others)] + [(99, "4111 1111 1111 1111 123")]
    found = {r.doc_id: r.text for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, value in enumerate(values):
        new = found[i].removeprefix("see ").removesuffix(", then")
        assert new != value and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", value), (value, new)
        assert value[-4:] != new[-4:], (value, new)
    assert [found[len(values) + i] for i in range(len(others))] == [f"see {v}, then" for v in others]
    assert found[99] == found[0].removeprefix("see ").removesuffix(", then") + " 123"


def test_benchmark_items_with_other_values(spark):
    # Questions made up for the test.
    items = [(1, "If Anna has 12 apples and gives Ben 5 apples while Anna eats 12 pears, how many does Anna have?"), (2, "short item here"), (3, None), (4, "")]
    same = "Well. If Carla has 30 apples and gives Dora 7 apples while Carla eats 30 pears, how many does Carla have? Bye"
    other = "If Carla has 30 apples and gives Dora 30 apples while Tom eats 31 pears, how many does Carla have?"
    texts = [(1, same), (1, same), (2, other), (3, "a short item here is"), (4, None), (5, ""), (6, "nothing of that sort")]
    documents, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(documents, benchmark).collect()} == {(1, 1), (3, 2)}
    assert contaminated_documents(documents.limit(0), benchmark).isEmpty() and contaminated_documents(documents, benchmark.limit(0)).isEmpty()


def test_repeated_documents_leave_no_blank_lines(spark):
    documents = spark.createDataFrame([(i, "One line.\n\nAnother.") for i in (1, 2)], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_similar_lines(spark, documents, "").collect()] == [1]


def test_benchmark_items_after_any_text(spark):
    # Questions made up for the test.
    tom = "Tom has 5 apples. Tom buys 3 more. Tom eats 2. How many apples does Tom have?"
    items = [(1, "What is the capital of France?"), (2, tom), (3, "NASA was founded in which year?")]
    texts = [(1, "Sample questions\nWhat is the capital of France?"), (2, tom.replace("Tom", "Mia")), (3, "Berlin is the capital of Germany."), (4, "They asked \"What is the capital of France?\" again")]
    texts += [(5, "WHAT IS NEW\nESA was founded in which year?"), (7, tom.upper())]
    documents, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(documents, benchmark).collect()} == {(1, 1), (2, 2), (4, 1), (5, 3), (7, 2)}


def test_short_benchmark_items_need_the_same_words(spark):
    # Items and texts made up for the test.
    items = [(1, "Yes"), (2, "Paris"), (3, "7"), (4, "What is 3 + 4?"), (5, "Anna Smith met Bob Jones")]
    texts = [(1, "Yes, Paris has 7 bridges."), (2, "He asked: What is 3 + 4?"), (3, "What is 8 + 9?"), (4, "Then Anna Smith met Bob Jones."), (5, "Then Carl Kent met Dora Lane.")]
    documents, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(documents, benchmark).collect()} == {(2, 4), (4, 5)}


def test_parts_of_long_benchmark_items(spark):
    # An item of made-up words; its names and numbers make some of its words slots.
    item = [f"{'Xy' if i % 5 == 0 else 'w'}{'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}" for i in range(60)]
    part = " ".join(item[20:45])
    texts = [(1, f"some text {part} and more"), (2, " ".join(item[:12])), (3, part.replace("Xy", "Zu")), (4, " ".join(item[20:33])), (5, part.replace(item[25], item[20]) + " " + " ".join(item[45:]))]
    documents, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r for r in contaminated_documents(documents, benchmark).collect()}
    assert set(found) == {1, 3, 4, 5} and found[1].share < 0.5 and (found[1].changed_slots, found[3].changed_slots) == (0, 5)


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, folder).cache()
        assert docs.columns == columns and 0.8 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
