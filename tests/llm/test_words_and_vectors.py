"""Spelling variants, hard negatives and toxicity scores, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sluice.llm import hard_negatives, spelling_variants, toxicity

ROOTS = ["elephant", "elefante", "mountain", "fontaine", "forêtière", "straßen", "wondering", "wandering", "aaaaaaaa", "abababab"]


def slipped(word: str, draw: random.Random) -> str:
    """The word with one letter removed, changed or added."""
    place, letter = draw.randrange(len(word)), draw.choice("abeé")
    return draw.choice([word[:place] + word[place + 1:], word[:place] + letter + word[place + 1:], word[:place] + letter + word[place:]])


def misspelt_texts() -> list[str | None]:
    draw = random.Random(7)
    words = [w for root in ROOTS for w in [root] * 40 + [slipped(root, draw) for _ in range(25)] + [slipped(slipped(root, draw), draw) for _ in range(25)]]
    draw.shuffle(words)
    texts = [", ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    return [*texts, texts[0], texts[0].upper(), None, "", "日本語 ñ", "x" * 3_000, "x" * 3_000 + " " + "x" * 2_999, "x" * 2_999]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def expected_variants(texts) -> set[tuple]:
    lower = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word
    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("group_words", [spelling_variants.GROUP_WORDS, 3])
def test_spelling_variants_match_brute_force(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling_variants, "GROUP_WORDS", group_words)
    texts = misspelt_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = [tuple(r) for r in spelling_variants.spelling_variants(spark, docs).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_variants(texts)
    assert any(form for _, form, *_ in found)


def test_no_words_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("",), ("once only elephant",)], "text string")
    assert spelling_variants.spelling_variants(spark, docs).collect() == []
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(spark, docs, min_letters=3)


def vector_rows() -> list[tuple]:
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + draw.normal(scale=0.5, size=8)).tolist(), int(draw.integers(3))) for i in range(400)]
    rows += [(i, rows[0][1], i % 2) for i in range(400, 560)]  # one vector many times
    rows += [(600, [0.0] * 8, 1), (650, [1.0, 2.0], 1), (700, [3e5] * 8, 2), (751, [3e5] * 8, 1), (752, [2.5e5] * 8, 1)]
    return rows + [(800, None, 1), (850, [1.0] * 8, None), (900, [1.0, None], 1), (950, [float("nan")] * 8, 1), (None, [1.0] * 8, 1), (1000, [1e30] * 8, 1), (1050, [], 1)]


def expected_negatives(rows) -> list[tuple]:
    usable = [(i, v, l) for i, v, l in rows if i is not None and v is not None and l is not None
              and all(x is not None and abs(x) < 1e29 for x in v)]
    vectors = np.array([[int(np.floor(256 * x)) for x in v] + [0] * (8 - len(v)) for _, v, _ in usable])
    out = []
    for anchor, (anchor_id, _, label) in enumerate(usable):
        if anchor_id % 50:
            continue
        scores = [int(s) for s in vectors @ vectors[anchor]]
        order = sorted(range(len(usable)), key=lambda r: (-scores[r], usable[r][0]))
        for p in [r for r in order if usable[r][2] == label and r != anchor][:5]:
            fitting = [r for r in order if usable[r][2] != label and 50 * scores[p] <= 100 * scores[r] <= 95 * scores[p]]
            out += [(anchor_id, usable[p][0], k + 1, usable[r][0], scores[p], scores[r]) for k, r in enumerate(fitting[:3])]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP_COMPONENTS", 400)
    rows = vector_rows()
    vectors = spark.createDataFrame([(*r, 0, "x") for r in [*rows, rows[3]]], "vec_id long, embedding array<double>, label int, score int, group string")
    found = sorted(tuple(r) for r in hard_negatives.hard_negatives(spark, vectors.repartition(4)).collect())
    assert found == expected_negatives(rows) and len(found) > 50
    assert hard_negatives.hard_negatives(spark, vectors.where("false")).collect() == []


def test_angle_windows_hold_every_row_of_a_score():
    draw = np.random.default_rng(1)
    direction, anchor, rows = draw.normal(size=6), np.floor(100 * draw.normal(size=6)), np.floor(100 * draw.normal(size=(500, 6)))
    angle = lambda v: np.arccos(np.clip(v @ direction / np.linalg.norm(v, axis=-1) / np.linalg.norm(direction), -1, 1))
    norms, scores, angles = np.linalg.norm(rows, axis=1), rows @ anchor, angle(rows)
    for score in np.linspace(scores.min(), scores.max(), 40):
        low, high = np.array([np.floor(score)]), np.array([np.floor(score) + 2000])
        start, end = hard_negatives.angle_window(angle(anchor), np.linalg.norm(anchor), low, high, (norms.min(), norms.max()))
        fits = (scores >= low) & (scores <= high)
        assert ((angles[fits] >= start) & (angles[fits] <= end)).all()


# Invented mild insults; every second one is disguised.
INSULTS = ["noodlehead", "blockhead", "nitwitted"]
DISGUISED = ["n00dlehead", "bl0ckh3ad", "nitwiiiitted", "b l o c k h e a d", "noodleheaaad", "n1twitted"]
PLAIN = ["the", "river", "stone", "paper", "window", "garden", "market", "yellow", "summer", "letter", "common", "little"]


def labelled_texts() -> list[tuple[int, str | None, int]]:
    draw, rows = random.Random(3), []
    for i in range(900):
        words, toxic = draw.choices(PLAIN, k=draw.randrange(20, 60)), int(i % 6 == 0)
        words = [w + draw.choice(["", "s", "ed", "ing"]) for w in words]
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS if i < 600 or i % 12 else DISGUISED))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxic_documents_are_found_though_disguised(spark):
    rows = labelled_texts()
    odd = [(2000, None), (2001, ""), (None, "the river"), (2002, "stone " * 30_000), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in [*((i, t) for i, t, _ in rows), *odd]], "doc_id long, text string, toxic string, score double")
    labels = spark.createDataFrame([(i, l) for i, _, l in rows if i < 600] + [(3000, 1), (None, 1), (1, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(spark, docs.repartition(3), labels).collect()
    assert len(found) == len(docs.collect()) and all(0 <= r.score <= 1 for r in found)
    predicted = {r.doc_id: r.predicted for r in found}
    unseen = [(i, toxic) for i, _, toxic in rows if i >= 600]
    assert sum(predicted[i] == toxic for i, toxic in unseen) >= 0.97 * len(unseen)
    assert [predicted[i] for i in (2000, 2001, None, 2002)] == [0] * 4


def test_without_both_labels_scores_are_the_prior(spark):
    docs = spark.createDataFrame([(1, "the river"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(spark, docs, none).collect()} == {0.5}
