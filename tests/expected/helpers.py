"""Shared helpers for the pure-Python reference implementations."""

import re
from collections import defaultdict, deque
from operator import attrgetter


def group_by(rows, *fields):
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*fields)(row)].append(row)
    return dict(groups)


def first_per_group(rows, *fields):
    return {key: group[0] for key, group in group_by(rows, *fields).items()}


def fetches(pages):
    """Deduplicate fetches by ``seq`` and return them in request order."""
    return [page for _, page in sorted(first_per_group(pages, "seq").items())]


def failed(page):
    return page.status is None or page.status >= 400


def transient(page):
    return page.status in (None, 408, 429) or page.status >= 500


def bfs_distances(seeds, get_neighbours):
    distances = dict.fromkeys(seeds, 0)
    queue = deque(seeds)
    while queue:
        node = queue.popleft()
        for neighbour in get_neighbours(node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def texts(tables):
    """Return the longest abstract for each pmid, omitting the pmid if that abstract is blank."""
    longest = {
        pmid: max(
            (row.abstract or "" for row in rows), key=lambda text: (len(text), text)
        )
        for pmid, rows in group_by(tables.articles, "pmid").items()
    }
    return {pmid: text for pmid, text in longest.items() if text.strip()}


def words(text):
    cleaned = "".join(
        char if char.isalpha() or re.match("[0-9]", char) else " " for char in text
    )
    return [word.lower() for word in cleaned.split()]
