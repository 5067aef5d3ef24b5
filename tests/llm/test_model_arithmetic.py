"""The arithmetic of the trained models and of packing against plain loops. All texts and numbers are made up for the tests."""

import math
from bisect import bisect_right

import numpy as np

from requestlens.llm import language_id, language_model, packing, quality, toxicity
from tests.llm.test_operators import ODD, made_up_texts


def logistic(x):
    return 1 / (1 + math.exp(-x))


def test_quality_scores_add_up_table_entries():
    draw = np.random.default_rng(5)
    features = draw.normal(size=(400, 4)).round(1)
    labels = ((features[:, 0] > 0) ^ (features[:, 1] > 0.5)).astype(int)
    model = quality.fit(features, labels, rounds=30)
    assert model.pairs
    for row, score in zip(features, model.score(features), strict=True):
        bins = [bisect_right(list(e), f) for e, f in zip(model.edges, row, strict=True)]
        entries = [t[b] for t, b in zip(model.tables, bins, strict=True)] + [t[bins[i], bins[j]] for (i, j), t in model.pairs.items()]
        assert math.isclose(score, logistic(model.bias + sum(entries)), rel_tol=1e-9)
    assert np.mean((model.score(features) > 0.5) == labels) > 0.9


def grams(text):
    text = text.lower()
    return {text[i : i + n] for n in toxicity.ORDERS for i in range(len(text) - n + 1)}


def code(gram):
    value = 0
    for character in gram:
        value = (value * int(toxicity.FACTOR) + ord(character)) % (1 << 64)
    return value


def test_toxicity_weights_follow_log_count_ratios():
    toxic, clean = made_up_texts(60, 2, ["awful", "hateful", "stone", "river"]), made_up_texts(90, 3, ["kind", "stone", "river"])
    sides = [[grams(t) for t in toxic], [grams(t) for t in clean]]
    expected = {}
    for gram in set().union(*sides[0], *sides[1]):
        a, b = (sum(gram in own for own in side) for side in sides)
        pooled = (a + b) / 150
        spread = math.sqrt(max(pooled * (1 - pooled), 1e-9) * (1 / 60 + 1 / 90))
        if abs(a / 60 - b / 90) / spread >= 4:
            expected[code(gram)] = math.log(((a + 1) / 62) / ((b + 1) / 92))
    labels = np.array([1] * 60 + [0] * 90)
    # The first step moves every feature's weight by the learning rate, so only its scale is left.
    first = toxicity.fit([*toxic, *clean], labels, steps=1)
    assert dict(zip(first.codes.tolist(), (first.weights / 0.05).round(3), strict=True)) == {c: round(r, 3) for c, r in sorted(expected.items())}
    model = toxicity.fit([*toxic, *clean], labels)
    weights = dict(zip(model.codes.tolist(), model.weights, strict=True))
    for text in [*toxic[:10], *clean[:10], *(t or "" for t in ODD)]:
        assert math.isclose(model.score(text), logistic(model.bias + sum(weights.get(code(g), 0) for g in grams(text))), rel_tol=1e-6, abs_tol=1e-12)


def test_language_model_probabilities_sum_to_one():
    draw = np.random.default_rng(4)
    size, context = 20, language_model.CONTEXT
    model = language_model.untrained(draw.dirichlet(np.ones(size)), width=5)
    for weight in model.weights():
        weight += draw.normal(0, 0.5, weight.shape)
    before = draw.integers(size, size=context)
    summed = sum(p * model.vectors[u] for p, u in zip(model.positions, before, strict=True))
    parts = [math.exp(sum(summed * t) + b) for t, b in zip(model.targets, model.bias, strict=True)]
    found = [math.exp(model.log_probabilities(np.append(before, unit))[0]) for unit in range(size)]
    assert math.isclose(sum(found), 1, rel_tol=1e-5)
    assert np.allclose(found, np.array(parts) / sum(parts), rtol=1e-4)


def test_recurrent_gradients_equal_finite_differences():
    draw = np.random.default_rng(3)
    model = language_id.ByteGRU.initial(["aa", "bb", "cc"], hidden=3, seed=1)
    weights = [w.astype("f8") for w in (model.inputs, model.recur, model.out, model.bias)]
    model = language_id.ByteGRU(model.languages, *weights)
    steps = draw.integers(97, 102, size=(7, 4)).astype(np.uint8)
    steps[5:, 1] = 0  # a text that ends early
    labels = np.array([0, 2, 1, 2])

    def loss():
        shares = model.probabilities(steps)[0]
        return -np.mean([math.log(shares[t, labels[row], row]) for t, row in np.argwhere(steps > 0)])

    for weight, slopes in zip(weights, model.gradients(steps, labels), strict=True):
        used = np.argwhere(np.abs(slopes) > 1e-6)
        for at in map(tuple, used[draw.permutation(len(used))[:25]]):
            kept = weight[at]
            weight[at] = kept + 1e-5
            above = loss()
            weight[at] = kept - 1e-5
            below = loss()
            weight[at] = kept
            assert math.isclose((above - below) / 2e-5, slopes[at], rel_tol=1e-4, abs_tol=1e-8)


def test_packing_takes_the_fullest_that_fits_and_closes_the_fullest():
    draw = np.random.default_rng(2)
    sequences, free_places, filled = packing.OpenSequences(100, 5), [], {}
    for length in [100, 1, 99, *map(int, draw.integers(1, 101, size=3000))]:
        free = min((f for f in free_places if f >= length), default=100)
        if free in free_places:
            free_places.remove(free)
        sequence, offset = sequences.place(length)
        assert offset == 100 - free == filled.get(sequence, 0)
        filled[sequence] = offset + length
        if free > length:
            if len(free_places) == 5:
                free_places.remove(min(free_places))
            free_places.append(free - length)
