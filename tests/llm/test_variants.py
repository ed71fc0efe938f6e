"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

from optionledger.llm.spelling_variants import near_words, spelling_variants, word_occurrences


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _edited(rng, word):
    place, letter = rng.randrange(len(word)), rng.choice("aeéßrz")
    return rng.choice([word[:place] + word[place + 1:], word[:place] + letter + word[place:],
                       word[:place] + letter + word[place + 1:]])


def _made_up_words(rng):
    words = {"".join(rng.choice("aeinrstéü") for _ in range(rng.randint(1, 12))) for _ in range(60)}
    for _ in range(3):
        words |= {_edited(rng, w) for w in words if len(w) > 1}
    return sorted(words - {""})


def test_near_words_equal_brute_force(spark):
    words = _made_up_words(random.Random(1)) + ["a" * 3000, "a" * 2999]
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    expected = {(a, b) for a in words for b in words if a != b and abs(len(a) - len(b)) < 2 and _one_edit(a, b)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_variants_equal_plain_rules(spark):
    rng = random.Random(2)
    pool = [w for w in _made_up_words(rng) if len(w) >= 5]
    texts = [", ".join(rng.choice([w, w.title()]) for w in rng.choices(pool, [3.0 ** rng.randint(0, 6) for _ in pool], k=90))
             for _ in range(120)] + [None, "", "12 _", "ÉCLAIR éclair"]
    texts.append("planets " * 5 + "planetz " * 30 + "planetzy " * 200)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lowered = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    forms = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if w != word and _one_edit(w, word))
        has_form = near and -near[0][0] >= 5 * n
        forms[word] = (near[0][1] if has_form else None, len(near), -near[0][0] if has_form else None)

    def root(word):
        return root(forms[word][0]) if forms[word][0] else word

    expected = {w: (f, root(w), counts[w], near, m) for w, (f, near, m) in forms.items()}
    assert any(f and root(w) != f for w, (f, *_) in forms.items())
    found = spelling_variants(word_occurrences(docs)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
    assert len(found) == len(expected)
    assert spelling_variants(word_occurrences(docs.limit(0))).count() == 0
