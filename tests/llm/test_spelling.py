"""Spelling variants against all pairs of words."""

import re

import pytest

from crease.llm.spelling import spelling_variants, word_counts

# Made-up words, many one letter apart.
COUNTS = {
    "letter": 100, "leter": 9, "lettter": 3, "lettar": 50, "better": 40, "bettter": 4, "bester": 20, "aaaaa": 5, "aaaaaa": 10,
    "aaaaaaa": 21, "été": 8, "étés": 3, "ete": 30, "alone": 7, "x": 900, "xy": 3, "y": 4, "nation": 12, "notion": 12, "motion": 25,
}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(counts):
    forms = {}
    for word, n in counts.items():
        near = [x for x in counts if one_apart(word, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[word] = (best if best and counts[best] >= 2 * n else None, len(near))
    found = set()
    for word, (form, near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        found.add((word, form, root, counts[word], near, counts.get(form)))
    return found


def test_variants_equal_all_pairs(spark):
    rows = [(w, n, "f") for w, n in COUNTS.items() if w != "letter"] + [("letter", 60, "f"), ("letter", 40, "f"), (None, 7, "f")]
    words = spark.createDataFrame(rows, "word string, n long, form string").repartition(3)
    got = spelling_variants(words).collect()
    assert {tuple(r) for r in got} == variants(COUNTS) and len(got) == len(COUNTS)
    assert spelling_variants(words.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(words, 1)


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "Étude ÉTUDE étude", "naïve×naïve÷b", "don't STOP,stop;stop 12ab3", "日本abc中", "abc", "word" * 3000, "end", "ing Äß"]
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, n long").coalesce(1)
    want = {}
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            want[run] = want.get(run, 0) + 1
    assert {r["word"]: r["n"] for r in word_counts(docs, 1, 1).collect()} == want
    assert {r["word"]: r["n"] for r in word_counts(docs).collect()} == {w: n for w, n in want.items() if len(w) > 4 and n > 2}
    assert word_counts(docs.limit(0)).count() == 0
