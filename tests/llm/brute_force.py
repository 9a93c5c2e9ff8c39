"""Brute-force reference implementations of the text deduplication operators, on lists of (doc_id, text)."""

import itertools
import os
import re
import string
from collections import Counter, defaultdict

from tests.llm.support import sort_rows, split_words

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lines_by_brute_force(rows, min_lines, long_line, min_frequency=10):
    line_counts = Counter(
        line for _, text in set(rows) for line in (text or "").split("\n")
    )
    seen_suffixes, results = defaultdict(list), {}
    for doc_id, text in sort_rows(set(rows)):
        lines = [] if text is None else text.split("\n")
        nonblank_indices, removed_indices = [
            line_index for line_index, line in enumerate(lines) if split_words(line)
        ], set()
        for start, line_index in enumerate(nonblank_indices):
            suffix = [lines[i] for i in nonblank_indices[start:]]
            longest_match = max(
                (
                    os.path.commonprefix([suffix, seen_suffix])
                    for seen_suffix in seen_suffixes[suffix[0]]
                ),
                key=len,
                default=[],
            )
            if len(longest_match) >= min_lines or any(
                len(line) >= long_line or line_counts[line] >= min_frequency
                for line in longest_match
            ):
                removed_indices.update(
                    range(
                        line_index, nonblank_indices[start + len(longest_match) - 1] + 1
                    )
                )
            seen_suffixes[suffix[0]].append(suffix)
        deduplicated_text = "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduplicated_text,
            len(lines),
            len(removed_indices),
        )
    return sort_rows(results[row] for row in rows)


def passages_by_brute_force(rows, window_size):
    seen_ngrams, results = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen_ngrams:
                removed_indices.update(range(start, start + window_size))
            seen_ngrams.add(ngram)
        leading_whitespace, *spaced_words = re.split(
            r"(?<!\S)(?=\S)", text or "", flags=re.ASCII
        )
        deduplicated_text = leading_whitespace + "".join(
            word
            for index, word in enumerate(spaced_words)
            if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_indices),
            None if text is None else deduplicated_text,
        )
    return sort_rows(results[row] for row in rows)


def classes_by_brute_force(rows, threshold_percent=75, shingle_size=5):
    return sort_rows(
        row[:3]
        for row in compute_links_brute_force(rows, threshold_percent, shingle_size)
    )


def compute_links_brute_force(rows, threshold_percent=75, shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").translate(ASCII_LOWER))
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size and 100 * intersection_size >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            n_links[a] += 1
            n_links[b] += 1
            if b not in components[a]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    min_doc_ids = [
        min((rows[m][0] for m in members if rows[m][0] is not None), default=None)
        for members in components
    ]
    return sort_rows(
        (doc_id, len(shingles), min_doc_id, degree)
        for (doc_id, _), shingles, min_doc_id, degree in zip(
            rows, shingle_sets, min_doc_ids, n_links
        )
    )
