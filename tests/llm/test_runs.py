"""Periodic runs against a plain search over all periods; the texts are made up here."""

import random

import numpy as np

from tidemark.llm.runs import collapse_runs, find_in_words, lyndon_groups


def plain_runs(words, min_words, copies):
    found, n = [], len(words)
    for period in range(1, n // copies + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_words, copies * period) and not any(
                    all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def words_with_runs(r, n, kinds):
    words = []
    while len(words) < n:
        unit = [r.randrange(kinds) for _ in range(r.randint(1, 9))]
        repeated = unit * r.choice([1, 1, 2, 3, 4, 9])
        words += repeated[:r.randint(1, len(repeated))]
    return words


def test_lyndon_words():
    r = random.Random(1)
    for _ in range(300):
        words = words_with_runs(r, r.randint(1, 40), r.randint(1, 4))
        length, group = lyndon_groups(np.array(words))
        lyndon = lambda i, j: all(words[i:j] < words[k:j] for k in range(i + 1, j))
        assert length.tolist() == [max(j - i for j in range(i + 1, len(words) + 1) if lyndon(i, j)) for i in range(len(words))]
        said = {}
        assert all(said.setdefault(g, words[i:i + k]) == words[i:i + k] for i, (g, k) in enumerate(zip(group, length)))


def test_runs_match_a_plain_search():
    r = random.Random(2)
    total = 0
    for _ in range(600):
        words = words_with_runs(r, r.randint(1, 160), r.choice([1, 2, 3, 30]))
        for min_words, copies in [(3, 3), (24, 3), (12, 4)]:
            want = plain_runs(words, min_words, copies)
            assert find_in_words(np.array(words), min_words, copies) == want
            total += len(want)
    assert total > 1000


def test_long_period_and_long_text():
    unit = list(range(4000))
    words = np.array([7, 8] + unit * 3 + [1, 2] + [5] * 300_000)
    assert find_in_words(words, 24, 3) == [(2, 12_000, 4000), (12_004, 300_000, 1)]


def test_collapsed_texts(make_docs):
    texts = [None, "", " \n", "a b", "x " + "é la " * 12 + "é z", "x " + "é la " * 12 + "é z", "a\x0b" * 23, "a\x1ca " * 24]
    got = {r["doc_id"]: (r["text"], r["n_words"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(make_docs(texts)).collect()}
    assert got[0] == got[1] == got[2] == ("", 0, []) and got[3] == ("a b", 2, [])
    assert got[4] == got[5] == ("x é la z", 27, [(1, 25, 2)])
    assert got[6] == (" ".join("a" * 23), 23, []) and got[7] == ("a\x1ca", 24, [(0, 24, 1)])
    assert collapse_runs(make_docs([])).count() == 0
