"""Benchmark items inside documents: verbatim, with new numbers and names, and by chance."""

from __future__ import annotations

from tidepool.llm.contamination import drop_contaminated, find_contamination

ITEM = "A farmer called Anna sells 12 apples for 3 dollars and later sells 12 pears. How much money does Anna earn in 3 days of work?"
VARIED = "A farmer called Peter sells 40 apples for 7 euros and later sells 40 pears. How much money does Peter earn in 7 days of work?"
UNFIT = "A farmer called Peter sells 40 apples for 7 euros and later sells 55 pears. How much money does Zoe earn in 9 days of work?"


def test_items_in_documents(spark):
    rows = [
        (1, "Some words before. " + ITEM + " And after.", "x"),
        (2, "x " * 30_000 + VARIED, "x"),
        (3, UNFIT, "x"),
        (4, "A farmer called the shop about apples and pears, and had much work.", "x"),
        (5, None, "x"),
        (6, "", "x"),
        (None, ITEM, "x"),
        (7, ITEM, "x"),
        (7, ITEM, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, coverage string")
    items = spark.createDataFrame([(10, ITEM), (11, None), (12, "Too short."), (None, ITEM), (10, ITEM)], "item_id long, text string")
    found = find_contamination(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 10), (7, 10)} and len(found) == 3
    assert all(0.9 <= r.coverage <= 1 for r in found)
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {3, 4, 5, 6, None}
    assert find_contamination(docs, items.limit(0)).count() == find_contamination(docs.limit(0), items).count() == 0


def test_items_without_windows(spark):
    items = {
        1: "Who wrote Hamlet?",
        2: "12 + 34.5 + 7 + 8 + 9 + 10 + 11 = ?",
        3: "谁写了《红楼梦》这本小说？",
        4: "小明有5个苹果,小红有3个苹果,一共有多少个苹果?",
        5: "?",
    }
    docs = {
        1: "He asked: who wrote Hamlet? Nobody knew.",
        2: "Who wrote the book Hamlet? Hamlet wrote. Who?",
        3: "Add 12 + 34.5 + 7 + 8 + 9 + 10 + 11 = ? by hand",
        4: "Add 12 + 3405 + 7 + 8 + 9 + 10 + 11 = ? by hand",
        5: "问题是：谁写了《红楼梦》这本小说？请回答。",
        6: "谁写了这本小说？",
        7: "问题：小明有5个苹果,小红有3个苹果,一共有多少个苹果？请回答。",
        8: "Who",
        9: "wrote Hamlet?",
    }
    found = find_contamination(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string").coalesce(1),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(1, 1, 1.0), (3, 2, 1.0), (5, 3, 1.0), (7, 4, 1.0)]


def test_equal_values_that_part(spark):
    item = "On the way home she buys 2 apples and 2 pears for the party. How many pieces of fruit does she carry in her bag?"
    docs = [(1, item.replace("2 apples", "3 apples").replace("2 pears", "5 pears")), (2, item.replace("2 pears", "4 pears")), (3, item)]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string")
    )
    coverage = {r.doc_id: r.coverage for r in found.collect()}
    assert set(coverage) == {1, 2, 3} and coverage[3] == 1 > coverage[1]
