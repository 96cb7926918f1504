"""Near duplicates among texts that are mostly boilerplate, against plain Python.

All texts are made up for these tests.
"""

import random

from pricetrail.llm.near_duplicates import near_duplicates, without_near_duplicates


def plain_groups(texts, size, percent):
    """The least index that links reach from each text, found by comparing all sets."""
    sets = []
    for text in texts:
        words = text.split()
        sets.append({" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))})
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= percent * len(x | y):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return [top(i) for i in range(len(texts))]


def templated(n, seed, own=(3, 60)):
    """Texts of a few templates with own words, and near copies of some of them."""
    rng = random.Random(seed)
    templates = [[f"t{k}w{i}" for i in range(150)] for k in range(3)]
    texts = []
    for i in range(n):
        if texts and rng.random() < 0.2:
            words = rng.choice(texts).split()
            words[rng.randrange(len(words))] = f"edit{i}"
        else:
            words = rng.choice(templates) + [f"d{i}w{j}" for j in range(rng.randint(*own))]
        texts.append(" ".join(words))
    return texts


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_finds_all_links_among_boilerplate(spark):
    texts = templated(400, 3)
    want = plain_groups(texts, 5, 80)
    assert 50 < len(set(want)) < 350
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_repeated_rows_leave_one(spark):
    texts = templated(6, 4, own=(80, 90))
    docs = documents(spark, texts)
    rows = docs.union(docs).union(spark.createDataFrame([(None, "no id"), (None, "no id"), (None, None)], docs.schema))
    kept = [tuple(r) for r in without_near_duplicates(rows).collect()]
    want = [(i, texts[i]) for i in sorted(set(plain_groups(texts, 5, 80)))]
    assert sorted(r for r in kept if r[0] is not None) == want
    assert sorted(str(r[1]) for r in kept if r[0] is None) == ["None", "no id"]
