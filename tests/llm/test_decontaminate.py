"""The questions here are made up for the tests."""

from tallyline.llm import decontaminate as dc

ITEM = "A farmer has 12 apples and gives 5 apples to his friend Maria before lunch, then 12 more fall. How many are left?"


def test_reparameterised_questions(spark):
    docs = spark.createDataFrame([
        (1, "Some text first. " + ITEM + " And after.", 0.1),
        (2, "Intro: " + ITEM.replace("12", "40").replace("5", "7").replace("Maria", "Jonas"), 0.1),
        (3, "A farmer has many apples and likes to eat them before lunch with his friend while it rains.", 0.1),
        (4, None, None), (5, "", 0.1), (None, ITEM, 0.1), (6, ITEM.upper(), 0.1)], "doc_id long, text string, share double")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "Too short.")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["share"] for r in dc.leaked_items(docs, items).collect()}
    assert set(found) >= {(1, 7), (2, 7), (6, 7)} and not {d for d, _ in found} & {3, 4, 5, None}
    kept = dc.without_leaks(docs, items)
    assert kept.columns == docs.columns and {1, 2}.isdisjoint(r["doc_id"] for r in kept.collect())


def test_values_must_agree(spark):
    items = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    # The two places of one number now hold different numbers.
    docs = spark.createDataFrame([(1, ITEM), (2, ITEM.replace("has 12", "has 31"))], "doc_id long, text string")
    share = {r["doc_id"]: r["share"] for r in dc.leaked_items(docs, items, 0.0).collect()}
    assert share[1] == 1 and share[2] < 1


def test_case_does_not_count(spark):
    item = "Der Bauer bringt am Morgen die Milch zur Molkerei und kauft auf der Straße Brot, Butter und Käse."
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item.lower()), (2, item.upper()), (3, item)], "doc_id long, text string")
    assert {r["doc_id"]: r["share"] for r in dc.leaked_items(docs, items).collect()} == {1: 1, 2: 1, 3: 1}


def test_short_items_and_items_of_numbers(spark):
    items = spark.createDataFrame([(1, "What is 12 times 7?"), (2, "Add 3, 14, 15, 92, 65, 35, 89, 79 and 32.")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Quiz. What is 12 times 7? It is 84."), (2, "What is 13 times 7?"), (3, "First add 3, 14, 15, 92, 65, 35, 89, 79 and 32."),
        (4, "Add 4, 14, 16, 92, 66, 35, 88, 79 and 31.")], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["share"]) for r in dc.leaked_items(docs, items).collect()} == {(1, 1, 1), (3, 2, 1)}


def test_items_of_one_or_two_words_drop_no_document(spark):
    items = spark.createDataFrame([(1, "Yes."), (2, "the valley")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Yes, we went to the market."), (2, "Down in the valley.")], "doc_id long, text string")
    assert dc.without_leaks(docs, items).count() == 2


def test_short_items_count_only_where_they_stand_alone(spark):
    items = spark.createDataFrame([(1, "down in the valley"), (2, "How tall is Maria? Tell me.")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "They lived down in the valley for years."), (2, "A song:\n\"Down in the valley\"\nIt is old."),
        (3, "Quiz. How tall is Maria? Tell me! Thanks."), (4, "Ask how tall is Maria, tell me later."), (5, None)], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in dc.leaked_items(docs, items).collect()} == {(2, 1), (3, 2)}


def test_corpus_leaks(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    found = {(r["doc_id"], r["item_id"]) for r in dc.benchmark_leaks(spark, small_dir).collect()}
    assert found >= {(d["doc_id"], i["item_id"]) for d in docs for i in items if i["text"] in d["text"]}


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert dc.leaked_items(no_docs, items).count() == 0
