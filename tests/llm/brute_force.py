"""Brute-force reference implementations of the corpus operators, intended for small inputs."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache
from itertools import combinations

from hopyard.llm.tokenizer import TokenizerFile, load
from tests.comparing import find_connected_components
from tests.llm.corpus import split_words


def reference_remove_boilerplate(
    rows, max_ratio: float, min_pages: int, copies_as_one=False
) -> list:
    def strip_line(line: str) -> str:
        return line.strip(" \t\r\x0b\x0c")

    def get_distinct_lines(text: str | None) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(filter(None, map(strip_line, (text or "").split("\n"))))
        )

    pages = [(host, get_distinct_lines(text)) for _, host, text in rows]
    pages = set(pages) if copies_as_one else pages
    pages_per_host = Counter(host for host, _ in pages)
    pages_per_line = Counter((host, line) for host, lines in pages for line in lines)
    boilerplate = {
        (host, line)
        for (host, line), count in pages_per_line.items()
        if line and count >= min_pages and count / pages_per_host[host] > max_ratio
    }
    result = []
    for doc_id, host, text in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (host, strip_line(line)) not in boilerplate
        ]
        result.append(
            (
                doc_id,
                host,
                text and "\n".join(content_lines),
                len(lines) - len(content_lines),
            )
        )
    return result


def reference_shingles(text: str | None, size: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def reference_duplicate_clusters(
    texts, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]
    components = find_connected_components(
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return [
        (n, len(s), components.get(n, n), components.get(n, n) == n)
        for n, s in enumerate(shingle_sets)
    ]


def reference_top_k_matches(vectors: dict, queries, k: int) -> list[tuple]:
    rows = []
    for query in queries:
        scores = {
            key: sum(map(math.prod, zip(vectors[query], v)))
            for key, v in vectors.items()
        }
        top_k = sorted(set(vectors) - {query}, key=lambda key: (-scores[key], key))[:k]
        rows += [(query, rank, key, scores[key]) for rank, key in enumerate(top_k, 1)]
    return rows


def recall(retrieved, ground_truth) -> float:
    pairs = {(query, key) for query, _, key, _ in retrieved}
    return sum((query, key) in pairs for query, _, key, _ in ground_truth) / len(
        ground_truth
    )


@cache
def library(name: str):
    return load(TokenizerFile.read(name))
