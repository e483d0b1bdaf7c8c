"""Reference implementations of the corpus operators, written for clarity rather than speed."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return (text or "").encode().lower().split()


def ngrams(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def shingle_set(text):
    words = words_of(text)
    return set(ngrams(words, min(5, len(words)))) if words else set()


def cluster_near_duplicates(texts):
    """Map each key to the smallest key in its connected component, linking texts with Jaccard similarity >= 0.75."""
    shingles = {key: shingle_set(text) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b]) > 0
    ]
    return find_connected_components(shingles, edges)


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def without_repeated_lines(texts, min_lines=2, min_chars=1):
    """Deduplicate line sequences across the ordered texts, keeping the first occurrence."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank_lines = [
            (line_no, line.strip(" \t\v\f\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        deleted = set()
        for size in {1, min_lines}:
            for window in ngrams(non_blank_lines, size):
                line_numbers, content = zip(*window)
                if content in seen and (
                    size == min_lines or len(content[0]) >= min_chars
                ):
                    deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(content)
        results.append(
            text
            and "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in deleted
            )
        )
    return results


def remove_repeated_ngrams(texts, size):
    """Return each text's words, excluding those covered by an n-gram of length ``size`` seen in an earlier text."""
    seen, results = set(), []
    for words in map(words_of, texts):
        word_ngrams = ngrams(words, size)
        covered = {
            start + offset
            for start, ngram in enumerate(word_ngrams)
            if ngram in seen
            for offset in range(size)
        }
        results.append(
            [word for position, word in enumerate(words) if position not in covered]
        )
        seen.update(word_ngrams)
    return results


def find_base_secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]


def compute_contamination_scores(texts, items):
    """For each overlapping text and item, return the maximum IDF-weighted fraction of item shingles in any window."""

    def get_shingles(text):
        return ngrams(re.findall(r"[^\W_]+", (text or "").casefold()), 5)

    inverted_index = defaultdict(set)
    for item_id, item in items.items():
        for shingle in get_shingles(item):
            inverted_index[shingle].add(item_id)
    scores = Counter()
    for doc_id, text in texts.items():
        doc_shingles = get_shingles(text)
        for item_id in {
            item_id
            for shingle in doc_shingles
            for item_id in inverted_index.get(shingle, ())
        }:
            item_shingles = get_shingles(items[item_id])
            weights = {
                shingle: math.log(1 + len(items) / len(inverted_index[shingle]))
                for shingle in item_shingles
            }
            windows = (
                set(doc_shingles[max(end - len(item_shingles), 0) : end])
                for end in range(len(doc_shingles) + len(item_shingles))
            )
            max_overlap = max(
                sum(weights[shingle] for shingle in window & weights.keys())
                for window in windows
            )
            scores[doc_id, item_id] = max_overlap / sum(weights.values())
    return scores


def find_nearest_neighbour_ids(vectors, query_ids, k):
    """Return the top ``k`` neighbour ids for each query by inner product, breaking ties by the smaller id."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = {}
    for query_id in query_ids:
        ranked_ids = ids[
            np.lexsort((ids, -(matrix * np.float64(vectors[query_id])).sum(axis=1)))
        ]
        neighbours[query_id] = ranked_ids[ranked_ids != query_id][:k].tolist()
    return neighbours


def tokenize_words(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(a, b):
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def group_spelling_variants(occurrences):
    """Group spelling variants by brute force into (word, form, root, n, n_near, form_n) rows, sorted by word."""
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    # One edit cannot change both ends of a word this long, so blocking on prefix and suffix avoids most comparisons.
    blocks = defaultdict(set)
    for word in counts:
        blocks[word[:2]].add(word)
        blocks[word[-2:]].add(word)
    neighbours = {
        a: [b for b in blocks[a[:2]] | blocks[a[-2:]] if is_one_edit_apart(a, b)]
        for a in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            w,
            forms.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(forms.get(w)),
        )
        for w in sorted(counts)
    ]
