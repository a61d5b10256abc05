"""Reference implementations of the co-author graph queries, using in-memory dictionaries."""

import unicodedata
from collections import Counter, defaultdict

from tests.expected.helpers import bfs_distances


class CoauthorNetwork:
    def __init__(self, links):
        self.teams = defaultdict(set)
        self.articles = defaultdict(set)
        self.circles = {}
        for pmid, author in links:
            self.teams[pmid].add(author)
            self.articles[author].add(pmid)

    def circle(self, author):
        """Return the author's closed neighbourhood: the author and all their co-authors."""
        if author not in self.circles:
            self.circles[author] = set().union(
                *(self.teams[pmid] for pmid in self.articles[author])
            )
        return self.circles[author]

    def strangers(self, author):
        """Return the author's two-hop neighbours: co-authors of co-authors, excluding direct co-authors."""
        neighbourhood = self.circle(author)
        return set().union(*map(self.circle, neighbourhood)) - neighbourhood

    def components(self):
        component_ids = {}
        for author in sorted(self.articles):
            if author not in component_ids:
                component_ids |= dict.fromkeys(
                    bfs_distances([author], self.circle), author
                )
        return component_ids

    def by_output(self):
        return sorted(
            self.articles, key=lambda author: (-len(self.articles[author]), author)
        )

    def modularity(self, communities):
        internal_weight, volumes = 0, Counter()
        for authors in self.teams.values():
            if len(authors) > 1:
                community_counts = Counter(communities[author] for author in authors)
                internal_weight += sum(
                    n * (n - 1) for n in community_counts.values()
                ) / (len(authors) - 1)
                volumes.update(community_counts)
        total_volume = volumes.total()
        return internal_weight / total_volume - sum(
            (volume / total_volume) ** 2 for volume in volumes.values()
        )


def coauthor_components(tables):
    network = CoauthorNetwork(tables.publications)
    component_ids = network.components()
    n_authors = Counter(component_ids.values())
    n_articles = Counter(
        component_ids[min(authors)] for authors in network.teams.values()
    )
    return [
        (author, component, n_authors[component], n_articles[component])
        for author, component in component_ids.items()
    ]


def collaboration_distance(tables):
    network = CoauthorNetwork(tables.publications)
    distances = bfs_distances(network.by_output()[:1], network.circle)
    for author in network.articles:
        predecessors = [
            other
            for other in network.circle(author)
            if other in distances and distances[other] == distances[author] - 1
        ]
        yield author, distances.get(author), min(predecessors, default=None)


def author_influence(tables, iterations=20):
    network = CoauthorNetwork(tables.publications)
    articles = network.articles
    authors_by_pmid = network.teams
    scores = {author: 1 / len(articles) for author in articles}
    for _ in range(iterations):
        contributions = {
            pmid: sum(scores[a] / len(articles[a]) for a in authors) / len(authors)
            for pmid, authors in authors_by_pmid.items()
        }
        scores = {
            a: 0.15 / len(articles)
            + 0.85 * sum(contributions[pmid] for pmid in articles[a])
            for a in articles
        }
    return [(author, score, len(articles[author])) for author, score in scores.items()]


def merge_author_variants(tables):
    articles = CoauthorNetwork(tables.publications).articles
    variants_by_name = defaultdict(list)
    for row in tables.authors:
        base_chars = [
            char
            for char in unicodedata.normalize("NFKD", row.authorname)
            if unicodedata.category(char) != "Mn"
        ]
        variants_by_name[" ".join("".join(base_chars).lower().split())].append(row)
    for normalized_name, rows in variants_by_name.items():
        canonical = min(
            rows, key=lambda row: (-len(articles[row.authorid]), row.authorid)
        )
        n_articles = len({pmid for row in rows for pmid in articles[row.authorid]})
        for row in rows:
            yield row.authorid, normalized_name, *canonical, len(rows), n_articles
