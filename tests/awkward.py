"""A small edge-case dataset for the tests. All pages, names and identifiers are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gleanery.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SITE_URL = "https://papers.example/"
CODE_BOOK_URL = "https://Codes.example/"
THIN_SPACE = "\N{THIN SPACE}"
BETA = "\N{MATHEMATICAL ITALIC SMALL BETA}"


def at(seconds=0.0, days=0):
    """Return a timestamp offset from a base time just before an hour, day and mid-March boundary."""
    return datetime(2024, 3, 14, 23, 59, 59, tzinfo=UTC) + timedelta(days, seconds)


def dictionary(*paragraphs, classes="max-w-md-lg mx-auto"):
    return f'<p>outside: no</p><div class="{classes}">{"".join(f"<p>{text}</p>" for text in paragraphs)}</div>'


def render_code_list(*items):
    anchors = [
        (code, "" if href is None else f' href="{href}"', text)
        for code, href, text in items
    ]
    entries = "".join(
        f'<li><a class="identifier"{href}> {code}</a> {text}</li>'
        for code, href, text in anchors
    )
    return f'<ul><li><a href="../help#top">Help</a></li>{entries}</ul>'


def render_search_hits(*pmids):
    return "".join(
        f'<b class="docsum-pmid-label">ID</b><i class="x docsum-pmid">{pmid}</i>'
        for pmid in pmids
    )


def article(
    title, author_names=(), paragraphs=("Text.",), identifier="10.1000/x", similar=()
):
    byline = "".join(f'<a class="full-name">{name}</a>' for name in author_names)
    abstract = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f'<H1 CLASS=heading-title> {title}&nbsp;</H1>{byline}<a class="id-link">\n{identifier}</a>'
        f'<a class="id-link">second</a><div class="abstract-content selected">{abstract}</div>{render_search_hits(*similar)}'
    )


def glossary_pages():
    url_a, url_b = "https://words.example/a#terms", "https://words.example/b#terms"
    navigation = (
        "Browse dictionary by letter: A",
        " Browse dictionary by letter: B",
        "no separator",
    )
    pages = [
        (
            50,
            1,
            url_a,
            200,
            dictionary(
                *navigation, "<b>dose:</b> ratio 1:2 ", "dose: other", "a b: x", ":"
            ),
        ),
        (
            51,
            1,
            url_b,
            203,
            dictionary(
                "&nbsp;D&amp;C: a<!-- x -->b", "c: 1<p>Dose: 2", "a%20b: lookalike"
            ),
        ),
        (10, 2, url_a, 200, dictionary("dose: earlier request, later run", "a b: x")),
        (
            11,
            2,
            url_b,
            200,
            dictionary("lost: container", classes="mx-auto max-w-md-lg"),
        ),
        (60, 3, url_a, 200, dictionary("only in a failed run: x", "dose: ratio 1:2")),
        (61, 3, url_b, 503, dictionary("error page: x")),
        (62, 3, url_b, None, None),
        (
            70,
            4,
            url_a,
            200,
            dictionary(
                "dose: earlier request, later run", "a b: x", "x&page=2: marker"
            ),
        ),
        (71, 4, url_b, 200, None),
    ]
    rows = [
        (*page, None if page[3] else 'timed "out"\nagain', at(page[0] / 100))
        for page in pages
    ]
    return rows + rows[:2]


def code_pages():
    index = render_code_list(
        ("A", "/a/", "First."),
        ("B", "/b/", "Second."),
        ("N", None, "No link."),
        ("A2", "a/", "Again."),
    )
    pages = [
        (1, 1, f"{CODE_BOOK_URL}all", 200, index),
        (
            2,
            1,
            f"{CODE_BOOK_URL}a/",
            200,
            render_code_list(
                ("A.1", "x", "Sub. ."),
                ("B", "../b/", "See also."),
                ("A", "/all", "Up."),
            ),
        ),
        (3, 1, f"{CODE_BOOK_URL}b/", 200, ""),
        (4, 1, f"{CODE_BOOK_URL}a/", 500, None),
        (
            5,
            1,
            f"{CODE_BOOK_URL}a/x",
            200,
            render_code_list(
                ("A.1.1", "./y?v=1", "Deeper."), ("a.1", "#here", "Lower case.")
            ),
        ),
        (
            6,
            1,
            f"{CODE_BOOK_URL}a/y?v=1",
            200,
            render_code_list(("A.1.1.1", "z", "Deeper still.")),
        ),
        (
            7,
            1,
            f"{CODE_BOOK_URL}a/z",
            200,
            "<li><a class=identifier>L</a> open <li><a class=identifier href=/a/>M</a> nested",
        ),
        (
            10,
            2,
            f"{CODE_BOOK_URL}all",
            200,
            render_code_list(
                ("A", "/a/", "Reworded."), ("C", "/c/", "Its page is missing.")
            ),
        ),
        (
            11,
            2,
            f"{CODE_BOOK_URL}a/",
            200,
            render_code_list(
                ("A.2", "w", "Added."), ("A.1", "x", "Sub. ."), ("A.1", "x", "Twice.")
            ),
        ),
        (
            20,
            3,
            f"{CODE_BOOK_URL}other",
            404,
            render_code_list(("E", None, "On an error page.")),
        ),
        (
            21,
            3,
            f"{CODE_BOOK_URL}other",
            200,
            render_code_list(("F", None, "Came too late.")),
        ),
        (
            30,
            4,
            f"{CODE_BOOK_URL}self",
            200,
            render_code_list(
                ("S", "self", "Links to its own page."), ("G", "/g", "Fails.")
            ),
        ),
        (31, 4, f"{CODE_BOOK_URL}g", None, None),
        (
            40,
            5,
            f"{CODE_BOOK_URL}self",
            200,
            render_code_list(("S", "self", "Links to its own page.")),
        ),
    ]
    rows = [(*page, None, at(page[0] / 10)) for page in pages]
    return rows[::-1] + rows[:2]


def search_pages():
    pages = [
        (1, "?term=c&page=1", 200, render_search_hits("2", "3", " 7")),
        (2, "?term=a%20b&page=2", 200, render_search_hits("4", "2", "3")),
        (3, "?term=a%20b&page=1", 200, render_search_hits("1", "2", "2")),
        (4, "?term=a%20b&page=004", 200, render_search_hits("5")),
        (5, "?term=D&C&page=1", 200, render_search_hits("6", "2", "1", "3")),
        (6, "?term=dose&page=1", 500, render_search_hits("90")),
        (7, "?term=dose&page=1", None, None),
        (8, "?term=dose&page=3", 429, None),
        (9, "?term=dose&page=0", 200, render_search_hits("8", "2")),
        (10, "?term=dose", 200, render_search_hits("91")),
        (11, "trending/", 200, render_search_hits("92")),
        (
            12,
            "?term=only%20in%20a%20failed%20run&page=1",
            200,
            render_search_hits("93", "2"),
        ),
        (13, "?term=x&page=2&page=1", 200, render_search_hits("9")),
        (14, "?term=c&page=1234567890", 200, render_search_hits("94")),
        (15, "?term=&page=1", 200, render_search_hits("")),
        (16, "?term=c&page=2", 204, render_search_hits("95")),
    ]
    rows = [
        (seq, SITE_URL + relative_url, status, html, None, at(seq / 8))
        for seq, relative_url, status, html in pages
    ]
    return [*rows, rows[0], (17, "no address", None, None, "", at(-3600))]


def article_pages():
    pages = [
        (1, "1", 503, article("Busy", ["Nobody"]), -9),
        (
            2,
            "1",
            200,
            article(
                "One",
                ["Ada Li", "Ada Li", " Ada Li"],
                [" a ", "", "b"],
                "PMC1",
                ["20", "1"],
            ),
            -8,
        ),
        (
            3,
            "1",
            200,
            article("One", [" Ada Li", "Ada Li"], [" a ", "", "b"], "PMC1"),
            0,
        ),
        (4, "1", 200, article("One, corrected", ["Ada Li"], [], similar=["21"]), 1),
        (5, "1", 200, "", 1),
        (6, "1", 200, article("One", ["Ada Li"], []), 2),
        (7, "2", 200, article("Two", ["Zoë Ng", "New Name", ""], similar=["21"]), -1),
        (8, "3", 404, article("Not found", ["Nobody"]), 0),
        (9, "3", 200, article("Three", ["Late Name"]), 3),
        (10, "4", 200, None, 0),
        (11, "6", 200, article("Six", ["New Name", "Bo Ek"]), 0),
        (12, " 7", 200, article("Seven", ["Zoë Ng"]), 0),
        (13, "8", 200, article("Eight", ["Cy Oz"]), 0),
        (14, "20", 200, article("Twenty", similar=["22", "21"]), 12),
        (15, "22", 200, article("Twenty-two", similar=["23", "20"]), 12),
        (16, "30", 200, article("Same"), 12),
        (17, "31\n", 200, f" {THIN_SPACE}", 12),
        (18, "32", 200, f"\x1f{THIN_SPACE}", 12),
        (19, "8", 408, None, 13),
        *((seq, "5", (None, 429, 502)[seq % 3], None, 14) for seq in range(20, 90)),
    ]
    rows = [
        (
            seq,
            pmid,
            f"{SITE_URL}{pmid}/",
            status,
            html,
            None if status else "reset\r\n",
            at(seq / 7, days),
        )
        for seq, pmid, status, html, days in pages
    ]
    return rows[::-1] + rows[:3] * 2


def articles():
    solar_abstract = "Solar panels work. Solar panels age."
    rows = [
        ("30", "Same", "Text.", "10.1000/x"),
        ("40", "Solar", solar_abstract, " DOI: 10.1000/X "),
        ("40", "Solar", solar_abstract, " DOI: 10.1000/X "),
        ("40", None, None, None),
        ("40", "Short", "Heart attack.", "10.1000/x"),
        ("41", "Copy", solar_abstract, "doi:"),
        ("42", "Tie", "Heart b a b a b.", ""),
        ("42", "Tie", "Heart a b a b a.", "10.12/short"),
        ("43", "Blank wins", "Dose.", "doi:doi:10.1000/y"),
        ("43", "", f"  \n\t\x1c{THIN_SPACE} ", None),
        ("44", "Only stop words", "Of the, and the.", "10.1000/a b"),
        (
            "45",
            "Marks",
            f"\n {BETA}-blockers (i.e., ÉTÉ's DNA)... work?!\xa0The Heart\nattack of the heart;"
            f" 5% (CI 1.2-3), x--y D&C.Dose{THIN_SPACE}. . risk of RISK of Risk ",
            "10.123456789/É",
        ),
        (
            "46",
            "Many sentences",
            " ".join(
                f"Heart attack {a}{b} dose rises." for a in "pqrstu" for b in "aeiou"
            ),
            None,
        ),
        ("47", "Figures", "12 34.", None),
        ("48", "Panels", "Old solar panels in the heart of town", None),
        ("8", None, None, None),
    ]
    return [
        (pmid, title, f"{SITE_URL}{pmid}/", abstract, joi)
        for pmid, title, abstract, joi in rows
    ]


def article_queue():
    rows = [
        ("1", "a b", False),
        ("2", "heart attack", False),
        ("3", "c", False),
        ("4", "c", False),
        ("5", "c", False),
        ("6", 'it\'s "quoted"\n', True),
        (" 7", "c", None),
        ("7 ", "", False),
        ("7", f"{BETA} blockers", False),
        ("8", "dose", None),
        ("12\n", "Heart", False),
        *((str(pmid), "heart attack", pmid % 2 == 0) for pmid in range(40, 48)),
        ("48", "solar", True),
    ]
    return [(pmid, f"{SITE_URL}{pmid}/", term, flag) for pmid, term, flag in rows]


def healthterms():
    reference_chain = [(f"step {n}", f"See step {n + 1}.") for n in range(6)]
    return [
        *reference_chain,
        ("step 6", ""),
        ("a b", "stored first"),
        ("a%20b", "see a b"),
        ("dose", "Seen daily."),
        ("heart attack", "See Heart."),
        ("Heart", "See heart attack"),
        ("HEART-ATTACK!", "See Heart.."),
        ("into a loop", "See Heart."),
        ("self", "See self."),
        ("", "The empty term."),
        ("the", "See ."),
        ("Solar Panels", "x"),
        (f"{BETA} blockers ~*+#", "y"),
        ("x&page=2", "z"),
    ]


def authors():
    names = [
        "Zoë Ng",
        "Zoe\N{COMBINING DIAERESIS}  NG",
        "\xa0zoe ng\n",
        "Ada Li",
        " ",
        "\t",
        "Bo Ek",
        "Un Linked",
    ]
    return [*enumerate(names, 1), (-4, "Below Zero")]


def publications():
    authors_by_pmid = {
        "2": [1],
        "40": [1, 2, 4, 4, 900],
        "41": [2, 4],
        "42": [4, 7, -4],
        "45": [7, 20],
        "46": [20, 21],
        "47": [5],
        "48": [3, 6],
        "99": [21, 22, 23],
    }
    return [
        (pmid, author_id)
        for pmid, author_ids in authors_by_pmid.items()
        for author_id in author_ids
    ]


def build_all_tables():
    return {
        "glossary_pages": glossary_pages(),
        "code_pages": code_pages(),
        "search_pages": search_pages(),
        "article_pages": article_pages(),
        "healthterms": healthterms(),
        "condition_codes": [
            ("A2", None, "A2 Heart attack, solar; heart"),
            ("Z", f"{CODE_BOOK_URL}z", "Z attack of the heart"),
            ("Y", None, "HEART-attack (solar)"),
            ("X", None, "Vitamin C"),
            ("b", None, ""),
        ],
        "article_queue": article_queue(),
        "articles": articles(),
        "authors": authors(),
        "publications": publications(),
        "crawl_seeds": [
            (1, "codes", "https://words.example/b#terms"),
            (2, "glossary", "https://words.example/b#terms"),
            (3, "glossary", "https://WORDS.example/new"),
            (4, "codes", f"{CODE_BOOK_URL}g"),
            (5, "codes", f"{SITE_URL}1/"),
            (6, "codes", "no address"),
            (7, "search", f"{SITE_URL}unknown-kind"),
            (8, "Codes", f"{CODE_BOOK_URL}unknown-kind"),
        ],
        "stop_words": [("a",), ("and",), ("in",), ("of",), ("the",)],
        "pages": [
            (
                1,
                None,
                "<h1>a</h1><h1>b</h1><article><p><b>one<br><p>two</p></article><article><p>not first</article>",
            ),
            (
                2,
                "x",
                "<li><a>no href</a><li>x<a href='?a=1&amp;b'>y</a></ul><li>z<DIV class='ad  big'>&lt;ad&gt;",
            ),
            (3, "x", None),
            (
                4,
                "x",
                '<script>"<h1>no</h1>"</script><!-- <div class=ad> --><div class=AD>no</div><h1>cut',
            ),
        ],
        "documents": [(doc_id, row[3]) for doc_id, row in enumerate(articles())],
    }


def write_tables(folder: Path, tables: dict) -> str:
    """Write each table's row tuples to a Parquet file in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[data_type])
                for column, data_type in TABLES[name].columns.items()
            ]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
