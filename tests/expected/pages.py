"""Expected results for the page queries. Each query's reference function takes the tables as lists of rows."""

from collections import defaultdict, namedtuple
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from re import search
from urllib.parse import urljoin

from tests.expected.helpers import (
    bfs_distances,
    failed,
    fetches,
    first_per_group,
    group_by,
)
from tests.expected.markup import tree

BASE_URL = "https://papers.example/"

Term = namedtuple("Term", "seq pos url term definition")
Code = namedtuple("Code", "seq pos run_id code url description")
Hit = namedtuple("Hit", "seq pos pmid url term page")
Record = namedtuple("Record", "seq pmid website_url title authors joi abstract")


def parse_terms(page):
    paragraphs = (
        []
        if failed(page)
        else tree(page.html).first("div", "max-w-md-lg mx-auto").all("p")
    )
    parts = [paragraph.text.partition(":") for paragraph in paragraphs]
    entries = [
        (head, tail)
        for head, colon, tail in parts
        if colon and head != "Browse dictionary by letter"
    ]
    return [
        Term(page.seq, pos, page.url, head.strip(), tail.strip())
        for pos, (head, tail) in enumerate(entries)
    ]


def resolve_link(page, anchor):
    return None if anchor.href is None else urljoin(page.url, anchor.href)


def parse_codes(page):
    items = (
        []
        if failed(page)
        else [item for item in tree(page.html).all("li") if item.all("a", "identifier")]
    )
    anchors = [item.first("a", "identifier") for item in items]
    return [
        Code(
            page.seq,
            pos,
            page.run_id,
            anchor.text.strip(),
            resolve_link(page, anchor),
            item.text.strip(),
        )
        for pos, (item, anchor) in enumerate(zip(items, anchors))
    ]


def parse_pmids(page):
    return (
        [element.text for element in tree(page.html).all(css="docsum-pmid")]
        if page.status == 200
        else []
    )


def parse_search_hits(page):
    _, marker, query = page.url.partition("?term=")
    term = query.partition("&page=")[0].replace("%20", " ")
    page_match = search(r"&page=([0-9]{1,9})\Z", page.url)
    pmids = parse_pmids(page) if marker else []
    result_page = page_match and int(page_match[1])
    return [
        Hit(page.seq, pos, pmid, f"{BASE_URL}{pmid}/", term, result_page)
        for pos, pmid in enumerate(pmids)
    ]


def parse_article(page):
    if page.status != 200:
        return Record(page.seq, page.pmid, page.url, None, [], None, None)
    root = tree(page.html)
    return Record(
        page.seq,
        page.pmid,
        page.url,
        root.first("h1", "heading-title").text.strip(),
        [name.text for name in root.all("a", "full-name")],
        root.first("a", "id-link").text.strip(),
        " ".join(
            part.text.strip()
            for part in root.first("div", "abstract-content selected").all("p")
        ),
    )


def get_complete_runs(tables):
    """Return glossary entries by run ID, excluding runs with a failed fetch."""
    runs = sorted(group_by(fetches(tables.glossary_pages), "run_id").items())
    complete_runs = {
        run_id: pages for run_id, pages in runs if not any(map(failed, pages))
    }
    return {
        run_id: [term for page in pages for term in parse_terms(page)]
        for run_id, pages in complete_runs.items()
    }


def extract_glossary(tables):
    return [
        term for page in fetches(tables.glossary_pages) for term in parse_terms(page)
    ]


def extract_code_links(tables):
    return [code for page in fetches(tables.code_pages) for code in parse_codes(page)]


def extract_search_hits(tables):
    return [
        hit for page in fetches(tables.search_pages) for hit in parse_search_hits(page)
    ]


def extract_articles(tables):
    return [parse_article(page) for page in fetches(tables.article_pages)]


def select_elements(tables):
    for page in tables.pages:
        root = tree(page.html)
        matches = {
            "title": root.all("h1")[:1],
            "ad": root.all("div", "ad"),
            "paragraph": root.first("article").all("p"),
            "link": [item for item in root.all("li") if item.all("a")],
        }
        for name, elements in matches.items():
            for pos, element in enumerate(elements):
                yield page.page_id, name, pos, element.text, (
                    element.first("a").href if name == "link" else None
                )


def resolve_page_links(tables):
    pages = fetches(tables.code_pages)
    first_fetches = first_per_group(pages, "run_id", "url")
    for page in pages:
        for pos, anchor in enumerate(
            tree(page.html).all("a") if page.status == 200 else []
        ):
            target_url = resolve_link(page, anchor)
            target_page = (
                None
                if target_url is None
                else first_fetches.get((page.run_id, target_url.partition("#")[0]))
            )
            yield page.seq, pos, anchor.href, target_url, target_page is not None, target_page and target_page.status


def first_search_terms(tables):
    for run_id, entries in get_complete_runs(tables).items():
        for rank, entry in enumerate(entries[:3], 1):
            yield run_id, rank, entry.term, f"{BASE_URL}?term={entry.term.replace(' ', '%20')}&page=1"


def glossary_history(tables):
    for url, pages in group_by(fetches(tables.glossary_pages), "url").items():
        snapshots = [
            (page.fetched_at, first_per_group(parse_terms(page), "term"))
            for page in pages
            if parse_terms(page)
        ]
        fetch_times = [*(time for time, _ in snapshots), None]
        for term in {term for _, entries in snapshots for term in entries}:
            start = version = 0
            definitions = [
                entries[term].definition if term in entries else None
                for _, entries in snapshots
            ]
            for definition, group in groupby(definitions):
                length = len(list(group))
                if definition is not None:
                    version += 1
                    yield url, term, version, definition, fetch_times[
                        start
                    ], fetch_times[start + length], length
                start += length


def code_changes(tables):
    for url, pages in group_by(fetches(tables.code_pages), "url").items():
        snapshots = [
            {entry.code: entry.description for entry in reversed(parse_codes(page))}
            for page in pages
        ]
        snapshots = [snapshot for snapshot in snapshots if snapshot] or [{}]
        old, new = snapshots[0], snapshots[-1]
        for code in old | new:
            if old.get(code) != new.get(code):
                change_type = (
                    "added"
                    if code not in old
                    else "removed" if code not in new else "reworded"
                )
                yield url, code, change_type, old.get(code), new.get(code)


def article_revisions(tables):
    fetch_times = {page.seq: page.fetched_at for page in tables.article_pages}
    for pmid, records in group_by(
        [record for record in extract_articles(tables) if record.title], "pmid"
    ).items():
        for old, new in pairwise(records):
            change_flags = (
                old.title != new.title,
                old.abstract != new.abstract,
                old.joi != new.joi,
            )
            change_flags += (set(old.authors) != set(new.authors),)
            if any(change_flags):
                yield new.seq, pmid, old.seq, fetch_times[new.seq], *change_flags


def crawl_code_tree(tables):
    for run_id, pages in group_by(fetches(tables.code_pages), "run_id").items():
        entries = defaultdict(
            list,
            {
                url: parse_codes(page)
                for url, page in first_per_group(pages, "url").items()
            },
        )
        depths = bfs_distances(
            [pages[0].url], lambda url: [entry.url for entry in entries[url]]
        )
        for code in {entry.code for url in depths for entry in entries[url]}:
            listing_urls = [
                url
                for url in depths
                if any(entry.code == code for entry in entries[url])
            ]
            min_depth = min(depths[url] for url in listing_urls)
            shallowest_urls = {url for url in listing_urls if depths[url] == min_depth}
            parent_candidates = [
                entry
                for url in depths
                if depths[url] == min_depth - 1
                for entry in entries[url]
            ]
            parents = [
                entry.code
                for entry in parent_candidates
                if entry.url in shallowest_urls
            ]
            yield run_id, code, min_depth + 1, min(parents, default=None), len(
                listing_urls
            )


def code_ancestors(tables):
    parents = {
        (run_id, code): parent for run_id, code, _, parent, _ in crawl_code_tree(tables)
    }
    subtrees = defaultdict(list)
    for run_id, code in parents:
        ancestor, distance = code, 0
        while ancestor is not None:
            subtrees[run_id, ancestor].append((code, distance))
            ancestor = parents[run_id, ancestor]
            distance = distance + 1
    for (run_id, ancestor), codes in subtrees.items():
        for code, distance in codes:
            yield run_id, code, ancestor, distance, parents[
                run_id, ancestor
            ] is None, len(codes)


def crawl_hierarchy(tables):
    def get_fetch_outcome(page):
        return (
            ("missing", None)
            if page is None
            else ("failed" if failed(page) else "arrived", page.status)
        )

    for run_id, pages in group_by(fetches(tables.code_pages), "run_id").items():
        pages_by_url = first_per_group(pages, "url")
        seed_url = pages[0].url
        if not parse_codes(pages[0]):
            yield seed_url, run_id, -1, -1, 0, None, None, seed_url, None, *get_fetch_outcome(
                pages[0]
            )
        for root in parse_codes(pages[0]):
            page = pages_by_url.get(root.url)
            outcome = (None, None) if root.url is None else get_fetch_outcome(page)
            yield seed_url, run_id, root.pos, -1, 1, None, root.code, root.url, root.description, *outcome
            for child in parse_codes(page) if page else []:
                entry = child.code, child.url, child.description.replace(".", "")
                yield seed_url, run_id, root.pos, child.pos, 2, root.code, *entry, None, None


def follow_similar_articles(tables):
    links = defaultdict(set)
    backlinks = defaultdict(set)
    for page in tables.article_pages:
        for pmid in parse_pmids(page):
            links[page.pmid].add(pmid)
            backlinks[pmid].add(page.pmid)
    depths = bfs_distances(
        [row.pmid for row in tables.article_queue], links.__getitem__
    )
    for pmid, depth in depths.items():
        if depth:
            yield pmid, depth, min(
                source for source in backlinks[pmid] if depths.get(source) == depth - 1
            )


def selector_drift(tables):
    records_by_day = defaultdict(list)
    for page in fetches(tables.article_pages):
        if page.status == 200:
            records_by_day[page.fetched_at.date()].append(parse_article(page))

    def miss_rate(records):
        return Fraction(sum(not record.abstract for record in records), len(records))

    for day, records in records_by_day.items():
        prior_week = [
            record
            for lag in range(1, 8)
            for record in records_by_day.get(day - timedelta(lag), [])
        ]
        missing_counts = [
            sum(not getattr(record, field) for record in records)
            for field in Record._fields[3:]
        ]
        alert = bool(prior_week) and miss_rate(records) * 2 > miss_rate(prior_week) * 3
        baseline = float(miss_rate(prior_week)) if prior_week else None
        yield day, len(records), *missing_counts, float(
            miss_rate(records)
        ), baseline, alert


def expected_search_term_funnel(tables):
    queued = {row.pmid: row.term for row in tables.article_queue}
    stored = {row.pmid for row in tables.articles}
    with_abstract = {
        row.pmid for row in tables.articles if (row.abstract or "").strip()
    }
    for term, hits in group_by(extract_search_hits(tables), "term").items():
        hit_pmids = {hit.pmid for hit in hits}
        n_attributed = sum(queued.get(pmid) == term for pmid in hit_pmids)
        n_queued, n_stored, n_with_abstract = (
            len(hit_pmids.intersection(pmids))
            for pmids in (queued, stored, with_abstract)
        )
        yield term, len(hits), len(
            hit_pmids
        ), n_queued, n_attributed, n_stored, n_with_abstract


def expected_search_term_overlap(tables):
    results = {
        term: {hit.pmid for hit in hits}
        for term, hits in group_by(extract_search_hits(tables), "term").items()
    }
    for (term_a, a), (term_b, b) in combinations(sorted(results.items()), 2):
        if len(a & b) >= 2:
            yield term_a, term_b, len(a & b), len(a), len(b), len(a & b) / len(a | b)


def expected_stream_discovery_lag(tables):
    fetch_times = {page.seq: page.fetched_at for page in tables.search_pages}
    pages_by_pmid = group_by(
        [page for page in tables.article_pages if page.status == 200], "pmid"
    )
    for pmid, hits in group_by(extract_search_hits(tables), "pmid").items():
        found_at = min(fetch_times[hit.seq] for hit in hits)
        loaded_at = min(
            (
                page.fetched_at
                for page in pages_by_pmid.get(pmid, [])
                if page.fetched_at >= found_at
            ),
            default=None,
        )
        yield pmid, found_at, loaded_at, loaded_at and (
            loaded_at - found_at
        ) // timedelta(seconds=1)


def distinct_authors(tables):
    return {(name,) for record in extract_articles(tables) for name in record.authors}


def link_authors(tables):
    author_ids = {row.authorname: row.authorid for row in tables.authors}
    article_authors = {
        (record.pmid, name)
        for record in extract_articles(tables)
        for name in record.authors
    }
    return [
        (pmid, name, author_ids[name])
        for pmid, name in article_authors
        if name in author_ids
    ]
