"""Row-by-row reference implementations that compute the expected store contents after each load."""

import math
import re
from collections import Counter

from tests.expected import pages
from tests.expected.helpers import failed, fetches, first_per_group, group_by, transient


def _insert_if_absent(existing, incoming):
    table = {row[0]: (*row, False) for row in existing}
    for row in incoming:
        table.setdefault(row[0], (*row, True))
    return list(table.values())


def load_glossary(tables):
    entries = [
        entry for run in pages.get_complete_runs(tables).values() for entry in run
    ]
    return _insert_if_absent(
        tables.healthterms, [(entry.term, entry.definition) for entry in entries]
    )


def _iter_code_entries(run):
    pages_by_url = first_per_group(run, "url")
    roots = pages.parse_codes(run[0])
    required_pages = [
        run[0],
        *(pages_by_url.get(root.url) for root in roots if root.url is not None),
    ]
    if any(page is None or failed(page) for page in required_pages):
        return
    for root in roots:
        yield root.code, root.url, root.description
        for child in (
            pages.parse_codes(pages_by_url[root.url]) if root.url is not None else []
        ):
            yield child.code, child.url, child.description.replace(".", "")


def load_codes(tables):
    runs = sorted(group_by(fetches(tables.code_pages), "run_id").items())
    return _insert_if_absent(
        tables.condition_codes,
        [row for _, run in runs for row in _iter_code_entries(run)],
    )


def _iter_discovered_articles(tables):
    pages_by_prefix = {}
    for page in fetches(tables.search_pages):
        if url_match := re.fullmatch(r"(?s)(.*&page=)([0-9]{1,9})", page.url):
            pages_by_prefix.setdefault(url_match[1], []).append(
                (int(url_match[2]), page.seq, page)
            )
    for term in dict.fromkeys(
        entry.term for run in pages.get_complete_runs(tables).values() for entry in run
    ):
        for *_, page in sorted(
            pages_by_prefix.get(
                f"{pages.BASE_URL}?term={term.replace(' ', '%20')}&page=", []
            )
        ):
            for pmid in pages.parse_pmids(page):
                yield pmid, f"{pages.BASE_URL}{pmid}/", term, False


def discover_articles(tables):
    return _insert_if_absent(tables.article_queue, _iter_discovered_articles(tables))


def _all_hits_as_queue_rows(tables):
    return [
        (hit.pmid, hit.url, hit.term, False)
        for hit in pages.extract_search_hits(tables)
    ]


def append_search_hits(tables):
    return [(*row, False) for row in tables.article_queue] + [
        (*row, True) for row in _all_hits_as_queue_rows(tables)
    ]


def append_hits_to_database(tables):
    rows = [*tables.article_queue, *_all_hits_as_queue_rows(tables) * 2]
    pending_counts = Counter(row[:3] for row in rows if row[3] is False)
    return [
        (*hit, n, pending_counts[hit])
        for hit, n in Counter(row[:3] for row in rows).items()
    ]


def rows_added_by_harvest(tables):
    """Yield ``table_name``, ``item``, ``authorname``, ``fields`` and ``ranyn`` for each row the harvest inserts."""
    queue = discover_articles(tables)
    records_by_url = _article_records_by_url(tables)
    author_ids = {name: id_ for id_, name in tables.authors}
    for name, rows in (
        ("healthterms", load_glossary(tables)),
        ("condition_codes", load_codes(tables)),
    ):
        yield from (
            (name, item, "", fields, None) for item, *fields, is_new in rows if is_new
        )
    yield from (
        ("article_queue", pmid, "", fields, ranyn)
        for pmid, *fields, ranyn, is_new in queue
        if is_new
    )

    existing_pmids = {row.pmid for row in tables.articles}
    links = set(tables.publications)
    loaded_names = set()
    for pmid, url, _, ranyn, _ in queue:
        if (
            ranyn is False
            and pmid not in existing_pmids
            and (record := records_by_url.get(url))
        ):
            yield "articles", pmid, "", [
                record.title,
                url,
                record.abstract,
                record.joi,
            ], None
            loaded_names.update(author_names := set(record.authors or ()))
            yield from (
                ("publications", pmid, name, [], None)
                for name in author_names
                if (pmid, author_ids.get(name)) not in links
            )
    yield from (
        ("authors", "", name, [], None) for name in loaded_names - author_ids.keys()
    )


def stream_discovery(tables):
    return _insert_if_absent(tables.article_queue, _all_hits_as_queue_rows(tables))


def _article_records_by_url(tables):
    non_transient_pages = first_per_group(
        [page for page in fetches(tables.article_pages) if not transient(page)], "url"
    )
    return {url: pages.parse_article(page) for url, page in non_transient_pages.items()}


def _get_loadable_requests(tables, flags=(False,)):
    records_by_url = _article_records_by_url(tables)
    existing_pmids = {row.pmid for row in tables.articles}
    requests = [
        row
        for row in tables.article_queue
        if row.ranyn in flags and row.pmid not in existing_pmids
    ]
    return [
        (row, records_by_url[row.url]) for row in requests if row.url in records_by_url
    ]


def load_articles(tables):
    return [
        (row.pmid, record.title, row.url, record.abstract, record.joi)
        for row, record in _get_loadable_requests(tables)
    ]


def backfill_articles(tables):
    for row, record in _get_loadable_requests(tables, flags=(False, True, None)):
        yield row.pmid, record.title, row.url, record.abstract, record.joi, row.ranyn, len(
            set(record.authors)
        )


def loaded_author_rows(tables):
    """Return (pmid, name, existing author ID, is new author, is new link) for each author of a loaded article."""
    author_ids = {row.authorname: row.authorid for row in tables.authors}
    links = set(tables.publications)
    return [
        (
            row.pmid,
            name,
            author_ids.get(name),
            name not in author_ids,
            (row.pmid, author_ids.get(name)) not in links,
        )
        for row, record in _get_loadable_requests(tables)
        for name in set(record.authors)
    ]


def rows_added_by_backfill(tables):
    """Yield ``table_name``, ``pmid``, ``authorname`` and ``title`` for each row added to the three article tables."""
    author_ids = {name: id_ for id_, name in tables.authors}
    links = set(tables.publications)
    loaded_names = set()
    for row, record in _get_loadable_requests(tables, flags=(False, True, None)):
        yield "articles", row.pmid, "", record.title
        loaded_names.update(author_names := set(record.authors))
        yield from (
            ("publications", row.pmid, name, None)
            for name in author_names
            if (row.pmid, author_ids.get(name)) not in links
        )
    yield from (
        ("authors", "", name, None) for name in loaded_names - author_ids.keys()
    )


def lookup_authors_in_database(tables):
    links = group_by(tables.publications, "authorid")
    for (name, authorid), n_pending in Counter(
        row[1:3] for row in loaded_author_rows(tables)
    ).items():
        yield name, authorid, n_pending, len(links.get(authorid, [])), len(
            set(links.get(authorid, []))
        )


load_articles_from_archive = load_articles


def load_articles_in_batches(tables):
    rows = sorted(load_articles(tables))
    return [
        (*row, index // math.ceil(len(rows) / 3) + 1) for index, row in enumerate(rows)
    ]


def stream_articles(tables):
    link_counts = Counter(pmid for pmid, _ in set(tables.publications))
    link_counts.update(
        pmid for pmid, *_, is_new in loaded_author_rows(tables) if is_new
    )
    return [(*row, link_counts[row[0]]) for row in load_articles(tables)]


def resume_article_load(tables):
    author_rows = loaded_author_rows(tables)
    table_stats = {
        "articles": ([row.pmid for row in tables.articles], len(load_articles(tables))),
        "authors": (
            tables.authors,
            len({name for _, name, _, is_new, _ in author_rows if is_new}),
        ),
        "publications": (
            tables.publications,
            sum(is_new for *_, is_new in author_rows),
        ),
    }
    for stop_after in (1, 2):
        for name, (keys, n_added) in table_stats.items():
            yield stop_after, name, len(keys) + n_added, n_added, len(
                set(keys)
            ) + n_added


def hourly_discovery(tables):
    steps = {
        "healthterms": load_glossary,
        "condition_codes": load_codes,
        "article_queue": discover_articles,
    }
    for name, load in steps.items():
        n_before = len(getattr(tables, name))
        n_after = len(load(tables))
        yield 1, name, n_before, n_after - n_before, n_after
        yield 2, name, n_after, 0, n_after


def harvested_author_rows(tables):
    records_by_url = _article_records_by_url(tables)
    for pmid, url, term, *_ in _insert_if_absent([], _iter_discovered_articles(tables)):
        for name in set(records_by_url[url].authors) if url in records_by_url else []:
            yield pmid, term, records_by_url[url].title, name


def refresh_articles(tables):
    def completeness_key(row):
        values = (row.abstract, row.title, row.joi, row.website_url)
        return len(row.abstract or ""), *(
            (value is not None, value) for value in values
        )

    existing = {
        pmid: tuple(max(rows, key=completeness_key))
        for pmid, rows in group_by(tables.articles, "pmid").items()
    }
    records = [record for record in pages.extract_articles(tables) if record.title]
    fetched = {
        r.pmid: (r.pmid, r.title, r.website_url, r.abstract, r.joi) for r in records
    }
    for pmid, row in (existing | fetched).items():
        if pmid in existing and pmid in fetched:
            yield *row, "unchanged" if row == existing[pmid] else "updated"
        else:
            yield *row, "kept" if pmid in existing else "inserted"


stream_glossary = load_glossary
stream_codes = load_codes
lookup_authors_in_store = lookup_authors_in_database
