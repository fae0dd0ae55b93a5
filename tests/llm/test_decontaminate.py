import re

from tillpoint.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, window):
    own, hit, found = split(text), set(), set()
    for item, question in items:
        asked = split(question)
        size = min(window, len(asked))
        for i in range(len(asked) - size + 1 if asked else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == asked[i : i + size]:
                    hit |= set(range(j, j + size))
                    found |= {item} - {None}
    return len(own), len(hit), sorted(found)


# Made-up benchmark items and documents, with nulls, repeats, a short item and one without an id.
ITEMS = [(1, "One two, three FOUR five six"), (2, "Été à Paris"), (1, "one two three four nine"), (None, "lost item words here"), (3, None), (4, "!!"), (5, "two three four five")]
DOCS = [
    (1, "x one TWO three-four five; six seven one two three four"), (2, "été à paris / Été À Paris"), (None, None), (4, ""),
    (4, ""), (5, "the lost item words here!"), (6, "one two three"), (7, "two three four " * 2000 + "five"),
]


def test_equals_brute_force(spark):
    docs = spark.createDataFrame([(*d, 0) for d in DOCS], "doc_id long, text string, n_hit int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = decontaminate.find_passages(docs, items, window=4).collect()
    assert len(got) == len(DOCS)
    for row in got:
        assert (row["n_words"], row["n_hit"], row["hit_items"]) == brute(row["text"], ITEMS, 4) if row["text"] else row["n_words"] == 0
    first = next(r for r in got if r["doc_id"] == 1)
    assert [s["text"] for s in first["hit_spans"]] == ["one TWO three-four five; six", "one two three four"]
    kept = decontaminate.without_passages(docs, items, window=4)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "4", "4", "6", "None"]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0
    assert decontaminate.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0
