"""Brute-force reference implementations of the text operators."""

import re
import string
from collections import Counter

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WHITESPACE = " \t\n\v\f\r"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def remove_duplicate_spans(rows, length=50):
    """Return the id, removed spans and remaining bytes for each ``(id, text)`` row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_doc_ids.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in encoded:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and min_doc_ids[text[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
            )
        )
    return results


def remove_common_lines(texts, min_documents):
    """Return the cleaned text, original line count and dropped line count for each text."""
    documents = [
        [
            (line, line.strip(WHITESPACE).translate(ASCII_LOWER))
            for line in (text or "").split("\n")
        ]
        for text in texts
    ]
    doc_freq = Counter(
        key for lines in documents for key in {key for _, key in lines if key}
    )
    cleaned_docs = [
        [line for line, key in lines if doc_freq[key] < min_documents]
        for lines in documents
    ]
    return [
        ("\n".join(cleaned), len(lines), len(lines) - len(cleaned))
        for lines, cleaned in zip(documents, cleaned_docs)
    ]


def fingerprint(text):
    """Return the unsigned SimHash of the text's four-word shingles."""
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    labels = {}
    for root in sorted(nodes):
        frontier = [] if root in labels else [root]
        labels.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in labels and has_edge(node, other)
            ]
            labels.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return labels


def compute_quality_metrics(text):
    """Count words, their code points, symbols, duplicate lines and words in repeated 8-grams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


def find_certain_spans(text):
    """Return ``(kind, start, end)`` for PII that can be identified by its format alone."""

    def extract_digits(value):
        return [int(char) for char in value if char in string.digits]

    def is_luhn_valid(value):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(x - 9 * (x > 9) for x in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_overlap_positions(text, item, window=13, max_substitutions=2, min_window=7):
    """Return the positions of the words in ``text`` that overlap the benchmark ``item``."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    if len(item_words) < window:
        window, max_substitutions = max(len(item_words), min_window), 0
    return {
        doc_start + i
        for doc_start in range(len(doc_words) - window + 1)
        for item_start in range(len(item_words) - window + 1)
        if sum(
            doc_words[doc_start + i] != item_words[item_start + i]
            for i in range(window)
        )
        <= max_substitutions
        for i in range(window)
    }
