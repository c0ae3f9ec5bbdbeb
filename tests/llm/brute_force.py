"""Brute-force reference implementations of the corpus operators, used to verify the Spark jobs."""

import re
import string
from collections import Counter
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def null_first(value):
    return value is not None, value


def shingles(text, width=5):
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def jaccard(left, right):
    return len(left & right) / (len(left) + len(right) - len(left & right))


def similarity_classes(rows, threshold=0.8, width=5):
    sets = [shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if jaccard(sets[i], sets[j]) >= threshold
    ]
    components = [{i} for i in range(len(rows))]
    for i, j in edges:
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (rows[i][0], min((rows[j][0] for j in nodes), key=null_first), degrees[i])
        for i, nodes in enumerate(components)
    ]


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (a != b))
            )
    return costs[-1]


def deduplicated_lines(rows, max_edits=1, min_chars=20):
    def is_duplicate(line, other):
        comparable = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        is_candidate = (
            comparable and (Counter(line) - Counter(other)).total() <= max_edits
        )
        return line == other or is_candidate and edit_distance(line, other) <= max_edits

    seen_lines, results = set(), []
    for doc_id, text in sorted(rows):
        lines, dropped = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip():
                dropped += [line_no] * any(
                    is_duplicate(line, other) for other in seen_lines
                )
                seen_lines.add(line)
        retained_lines = (
            line for line_no, line in enumerate(lines) if line_no not in dropped
        )
        results.append((doc_id, len(lines), dropped, "\n".join(retained_lines)))
    return results


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def find_phrase_matches(words, phrase, slop):
    """Yield ``(start, end)`` for each phrase match, using the earliest end for each start."""
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        ):
            remaining = iter(words[start:end])
            if all(word in remaining for word in phrase):
                yield start, end
                break


def compute_contamination(rows, items, width=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - width + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[i : i + width]), set()).add(
                item_id
            )
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + size])):
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                0 < 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def find_strong_secrets(text):
    """Return high-confidence secret spans as ``(kind, start, end)``, sorted by start offset."""
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_chars) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])
