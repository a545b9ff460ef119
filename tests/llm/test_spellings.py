"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

import random
from collections import Counter

from marketframe.llm import spellings


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k, c in enumerate(a) if c != b[k]), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def plain_variants(counts, times=5):
    words, out = sorted(counts), {}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and _near(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in words}
    form = {w: b if b and counts[b] >= times * counts[w] else None for w, b in best.items()}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    counts = Counter({"".join(rng.choices("abé", k=rng.randint(4, 9))): rng.choice([1, 2, 3, 15, 80, 400, 2001]) for _ in range(300)})
    counts.update({"x" * 3000: 3, "x" * 3001: 30, "y" + "x" * 2999: 2, "aaa": 50})
    words = spark.createDataFrame([(k, w) for k, (w, n) in enumerate(counts.items()) for _ in range(n)], "doc_id long, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.spelling_variants(words, 4, 2).collect()}
    assert got == plain_variants({w: n for w, n in counts.items() if len(w) >= 4 and n >= 2})


def test_words(spark):
    texts = ["Éa B-c ÀÿZ×Ω", None, "", "1 2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.word for r in spellings.words_of(docs).collect()) == sorted(["Éa", "b", "c", "Àÿz×"])
    assert spellings.spelling_variants(spellings.words_of(docs)).count() == 0
    assert spellings.spelling_variants(spellings.words_of(docs.limit(0))).count() == 0
