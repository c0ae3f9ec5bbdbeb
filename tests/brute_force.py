"""Naive row-by-row reference implementations of the learners, used to verify the Spark jobs."""

import math
from dataclasses import dataclass, field
from functools import cache, cached_property

import pyarrow.parquet as pq

from tallyrank.functions.votes import FEATURES, PARTIES, VOTES

EPSILON = 1e-9
_FEATURE_DEFINITIONS = {
    f"{vote}_{suffix}": (i, suffix[0])
    for i, vote in enumerate(VOTES)
    for suffix in ("yes", "no")
}


@dataclass(frozen=True)
class Member:
    row_id: int
    party: str | None
    votes: tuple[str, ...]
    chamber: str | None = None

    def value(self, feature):
        position, level = _FEATURE_DEFINITIONS[feature]
        return int(self.votes[position] == level)

    @cached_property
    def pattern(self):
        return sum(self.value(feature) << bit for bit, feature in enumerate(FEATURES))

    def passes(self, tests):
        return all(self.value(feature) == value for feature, value in tests)


def _read_valid_rows(path):
    rows = pq.read_table(path).to_pylist()
    return [
        (row, tuple(row[v] for v in VOTES))
        for row in rows
        if all(row[v] in ("y", "n", "?") for v in VOTES)
    ]


def load_valid_members(data_dir):
    rows = _read_valid_rows(f"{data_dir}/vote_records.parquet")
    members = [
        Member(row["row_id"], row["party"], votes, row["chamber"])
        for row, votes in rows
    ]
    return sorted(
        (member for member in members if member.party in PARTIES),
        key=lambda member: member.row_id,
    )


def load_valid_sheets(data_dir):
    return {
        Member(row["sheet_id"], None, votes)
        for row, votes in _read_valid_rows(f"{data_dir}/new_votes.parquet")
    }


def holdout_split(members):
    n_train = len(members) * 335 // 435
    return members[:n_train], members[n_train:]


def count_by_party(members):
    return tuple(sum(member.party == party for member in members) for party in PARTIES)


def majority_party(members):
    n_democrats, n_republicans = count_by_party(members)
    return PARTIES[n_republicans > n_democrats]


def outcomes(members, predict):
    """Return the confusion counts ``tp, fp, fn, tn`` for ``predict``, which maps a member to a party."""
    pairs = [
        (member.party == "republican", predict(member) == "republican")
        for member in members
    ]
    return tuple(
        pairs.count(pair)
        for pair in ((True, True), (False, True), (True, False), (False, False))
    )


def accuracy_and_kappa(tp, fp, fn, tn):
    n = tp + fp + fn + tn
    p_chance = ((tp + fn) * (tp + fp) + (tn + fp) * (tn + fn)) / n**2
    return (tp + tn) / n, (
        ((tp + tn) / n - p_chance) / (1 - p_chance) if p_chance < 1 else None
    )


@cache
def _distance(a, b):
    return sum(0 if x == y else 1 if "?" in (x, y) else 2 for x, y in zip(a, b))


def neighbors(member, training, k=10):
    distances = [_distance(member.votes, other.votes) for other in training]
    radius = max(sorted(distances)[:k], default=0)
    return [other for other, distance in zip(training, distances) if distance <= radius]


def parse_conditions(text):
    return tuple(
        (condition.split("=")[0], int(condition.split("=")[1]))
        for condition in text.split("/")
        if condition
    )


def format_conditions(tests):
    return "/".join(f"{feature}={value}" for feature, value in tests)


def _entropy(counts):
    return -sum(
        count / sum(counts) * math.log2(count / sum(counts))
        for count in counts
        if count
    )


def score_splits(members, features=FEATURES):
    """Return each feature's (count of ones, information gain, gain ratio), and the best split feature or None."""
    scores = {}
    for feature in features:
        subsets = [
            [member for member in members if member.value(feature) == value]
            for value in (0, 1)
        ]
        gain = _entropy(count_by_party(members)) - sum(
            len(s) / len(members) * _entropy(count_by_party(s)) for s in subsets
        )
        gain = gain if gain >= EPSILON else 0.0
        scores[feature] = (
            len(subsets[1]),
            gain,
            gain / _entropy([len(s) for s in subsets]) if all(subsets) else None,
        )
    candidates = {
        f: s for f, s in scores.items() if s[1] > 0 and 2 <= s[0] <= len(members) - 2
    }
    mean_gain = sum(score[1] for score in candidates.values()) / max(len(candidates), 1)
    gain_ratios = {
        feature: score[2]
        for feature, score in candidates.items()
        if score[1] > mean_gain - EPSILON
    }
    return scores, next(
        (
            f
            for f, ratio in gain_ratios.items()
            if ratio > max(gain_ratios.values()) - EPSILON
        ),
        None,
    )


def binomial_cdf(k, n, p):
    return math.fsum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))


@cache
def rate_with_tail(k, n, tail):
    """Solve ``P(Binomial(n, p) <= k) = tail`` for ``p`` by bisection."""
    low, high = 0.0, 1.0
    for _ in range(55):
        mid = (low + high) / 2
        low, high = (mid, high) if binomial_cdf(k, n, mid) > tail else (low, mid)
    return low


@dataclass
class Node:
    tests: tuple
    members: list
    cost: float
    split: str | None = None
    children: list = field(default_factory=list)

    def walk(self):
        yield self
        for child in self.children:
            yield from child.walk()

    def leaves(self):
        return [node for node in self.walk() if node.split is None]

    def leaf_of(self, member, stop_at=None):
        return (
            self
            if self.split in (None, stop_at)
            else self.children[member.value(self.split)].leaf_of(member, stop_at)
        )

    def predict(self, member, stop_at=None):
        return majority_party(self.leaf_of(member, stop_at).members)

    def rows(self):
        return [
            (
                format_conditions(n.tests),
                n.split,
                *count_by_party(n.members),
                majority_party(n.members),
            )
            for n in self.walk()
        ]


def fit_tree(members, tests=(), prune=True, max_depth=len(FEATURES), features=FEATURES):
    leaf = Node(
        tests,
        members,
        len(members) * rate_with_tail(min(count_by_party(members)), len(members), 0.25),
    )
    split = (
        score_splits(members, features)[1]
        if len(tests) < max_depth and min(count_by_party(members))
        else None
    )
    if split is None:
        return leaf
    children = [
        fit_tree(
            [m for m in members if m.value(split) == value],
            (*tests, (split, value)),
            prune,
            max_depth,
            features,
        )
        for value in (0, 1)
    ]
    subtree_cost = sum(child.cost for child in children)
    return (
        leaf
        if prune and leaf.cost - subtree_cost < EPSILON
        else Node(tests, members, subtree_cost, split, children)
    )


def rule_statistics(tests, party, members):
    """Return a rule's covered row count, correct prediction count and Laplace-smoothed confidence."""
    covered = [member for member in members if member.passes(tests)]
    n_correct = sum(member.party == party for member in covered)
    return len(covered), n_correct, (n_correct + 1) / (len(covered) + 2)


def fit_rules(members, features=FEATURES):
    """Fit a tree and simplify its leaf paths into distinct ``(conditions, party)`` rules."""
    rules = set()
    for leaf in fit_tree(members, features=features).leaves():
        conditions, party = sorted(
            leaf.tests, key=lambda cond: FEATURES.index(cond[0])
        ), majority_party(leaf.members)
        while True:
            candidates = [
                [cond for cond in conditions if cond != dropped]
                for dropped in conditions
            ] + [conditions]
            best = max(
                candidates,
                key=lambda candidate: rule_statistics(candidate, party, members)[2],
            )
            if best is conditions:
                break
            conditions = best
        rules.add((tuple(conditions), party))
    return rules


def fit_rule_classifier(members, features=FEATURES):
    """Return a function that predicts a member's party by a confidence-weighted vote of the rules from `fit_rules`."""
    rules = [
        (*rule, rule_statistics(*rule, members)[2])
        for rule in fit_rules(members, features)
    ]

    def predict(member):
        votes = [
            weight if party == "republican" else -weight
            for tests, party, weight in rules
            if member.passes(tests)
        ]
        return PARTIES[sum(votes) > EPSILON] if votes else majority_party(members)

    return predict


def expand_split_counts(split_counts):
    """Expand rows of aggregated split counts into lists of training and validation members."""
    subsets = [], []
    for row in split_counts:
        votes = tuple(
            "?yn"[row.pattern >> 2 * position & 3] for position in range(len(VOTES))
        )
        for subset, counts in zip(
            subsets,
            ((row.negatives, row.positives), (row.test_negatives, row.test_positives)),
        ):
            subset += [
                Member(0, party, votes)
                for party, count in zip(PARTIES, counts)
                for _ in range(count)
            ]
    return subsets


def winnow_features(training, validation):
    """Fit a tree on ``training`` and return its split features that do not increase the validation error."""
    tree = fit_tree(training)
    errors = {
        node.split: sum(tree.predict(m, node.split) != m.party for m in validation)
        for node in tree.walk()
    }
    return [feature for feature in FEATURES if errors.get(feature, -1) >= errors[None]]


def score_saved_ensemble(model, member):
    """Return the weighted republican vote share for a member, given the rows of a saved ensemble."""
    matched_rows = [row for row in model if member.pattern & row.mask == row.value]
    positive_weight = 0
    total_weight = 0
    for trial_no in sorted({row.trial_no for row in model}):
        trial_rows = [row for row in matched_rows if row.trial_no == trial_no]
        voters = [row for row in trial_rows if row.confidence] or trial_rows
        positive_weight += trial_rows[0].trial_weight * (
            sum((2 * r.label - 1) * (r.confidence or 1) for r in voters) > EPSILON
        )
        total_weight += trial_rows[0].trial_weight
    return positive_weight / total_weight
