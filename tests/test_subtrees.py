"""Compare task-local tree helpers with the brute-force reference on many small datasets with frequent ties."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyrank.functions.subtrees import (
    Cases,
    TreeOptions,
    random_feature_key,
    grow_subtrees,
)
from tallyrank.functions.votes import FEATURES, PARTIES
from tests import brute_force as slow

_GROUP = st.tuples(
    st.sampled_from(PARTIES), st.text("yn?", min_size=4, max_size=4), st.integers(1, 6)
)
_MEMBERS = st.lists(_GROUP, min_size=1, max_size=25).map(
    lambda groups: [
        slow.Member(0, party, (*v[:2], *"y" * 12, *v[2:]))
        for party, v, n in groups
        for _ in range(n)
    ]
)


def _to_bitmasks(conditions):
    bits = [(FEATURES.index(feature), value) for feature, value in conditions]
    return sum(1 << position for position, _ in bits), sum(
        value << position for position, value in bits
    )


def _pattern(member):
    return _to_bitmasks((feature, member.value(feature)) for feature in FEATURES)[1]


def _build_cases(datasets):
    keys = sorted(
        {
            (root, _pattern(member))
            for root, members in enumerate(datasets)
            for member in members
        }
    )
    weights = np.zeros((len(keys), 2))
    for root, members in enumerate(datasets):
        for member in members:
            weights[
                keys.index((root, _pattern(member))), PARTIES.index(member.party)
            ] += 1
    return Cases(*np.array(keys).T, weights)


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(st.lists(_MEMBERS, min_size=1, max_size=3))
def test_batch_fitted_trees_match_individually_fitted_trees(datasets):
    cases = _build_cases(datasets)
    trees = list(map(slow.fit_tree, datasets))
    nodes, predicted = grow_subtrees(
        cases, np.zeros((len(datasets), 3), int), TreeOptions()
    )
    actual = zip(
        *nodes.select(["root", "mask", "value", "negatives", "positives"])
        .to_pydict()
        .values()
    )
    expected = [
        (i, *_to_bitmasks(n.tests), *slow.count_by_party(n.members))
        for i, t in enumerate(trees)
        for n in t.walk()
    ]
    assert sorted(actual) == sorted(expected)

    parties = {
        (root, _pattern(m)): tree.predict(m)
        for root, tree in enumerate(trees)
        for m in tree.members
    }
    assert [PARTIES[label] for label in predicted] == [
        parties[key] for key in zip(cases.roots, cases.patterns)
    ]


def test_feature_sampling_is_approximately_uniform():
    seeds, masks = np.meshgrid(np.arange(100), 1 << np.arange(32))
    sort_keys = random_feature_key(
        seeds.reshape(-1, 1), masks.reshape(-1, 1), np.zeros(1, int), np.arange(32)
    )
    counts = np.bincount(np.argsort(sort_keys)[:, :5].ravel())
    assert 420 < counts.min() and counts.max() < 580
