"""Edge-case input tables for the tests. All data is synthetic, including the malformed documents."""

import json
import random
from datetime import UTC, datetime, timedelta

XLINK_NS = "http://ns.example/xlink"
LAW_NS = "http://ns.example/law"
DOCTYPE = 'article PUBLIC "-//TEST//DTD Article v1//EN" "a.dtd"'
START = datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC)

DTDS = [
    (1, "sci", "article-v1", "article", "1", DOCTYPE, "https://dtd.example/1"),
    (2, "sci", "article-v2", "article", None, "article-v3", None),
    (3, "sci", "article-v3", "article", "3", "", None),
    (4, "law", "act-v1", "act", "1", "act-v1", None),
    (7, "law", "unused", "act", None, None, None),
]
REPOSITORIES = [
    (
        "shelf",
        "The Shelf",
        "https://shelf.example/",
        None,
        "xa",
        None,
        " YES ",
        "BY/4.0 ",
        None,
    ),
    (
        "dépôt one",
        "Dépôt",
        "https://depot.example/",
        "",
        "xb",
        None,
        "yes",
        "https://depot.example/rights",
        None,
    ),
    (
        "closed",
        "Closed",
        "https://closed.example/",
        None,
        None,
        None,
        "no",
        "#N/A",
        None,
    ),
    (
        "lex:xa",
        "Laws A",
        "https://xa.example/",
        None,
        "xa",
        None,
        "yes",
        "inferredLicense-XA",
        None,
    ),
    ("lex:xb", "Laws B", "https://xb.example/", None, "xb", None, "Yes", "", None),
    ("lex:", "Stateless", "https://none.example/", None, None, None, None, " ", None),
]
RULES = [
    (
        "1",
        "journal_acronym",
        "2",
        "//journal-id[@journal-id-type='publisher-id']/text()",
        "{1,2,3}",
        "",
    ),
    ("1", "doi", "0", '//article-id[@pub-id-type="doi"]/text()', " {1, 2} ", None),
    ("1", "doi", "3", "//article-id[2]/text()", "{2}", "{}"),
    (" +1", "article_type", "2", "/*/@article-type", "{1,2,3}", " "),
    ("01", "article_title", "7", "/*/front//article-title//text()", "{1,2,3}", ""),
    (
        "1",
        "license_url",
        "7",
        "//permissions/license/@k:href",
        "{1,2}",
        f"{{{{k,{XLINK_NS}}}}}",
    ),
    ("2", "issn", "4", "//issn/text()", "", ""),
    ("2", "issn", "9", "//journal-meta/issn/text()", "{2,1}", ""),
    ("2", "issn", "1", "//issn[2]/text()", "{2}", ""),
    ("2", "own_text", "5", "//license/text()", "{1,2,3}", ""),
    (
        "2",
        "law_title",
        "1",
        "/w:act/w:meta/w:title/text()",
        "{4}",
        f"{{{{w,{LAW_NS}}},{{k,{XLINK_NS}}}}}",
    ),
    ("2", "bare_title", "4", "/act/meta/title/text()", "{4}", ""),
    ("2", "unbound", "7", "//license/@z:href", "{1}", ""),
    ("2", "broken", "7", "//license[", "{1}", ""),
    ("2", "it's \\ odd", "6", "//license//@href", None, None),
    ("3", "doi", "3", "//article-id/text()", "{1,2,3}", ""),
    ("3", "license_url", "2", "//license/@k:href", "{1,3}", f"{{{{k,{XLINK_NS}}}}}"),
    ("2", "issn", "0", "//other/text()", "{1}", ""),
    ("2", "other", "0", "//other/text()", "{}", ""),
    ("2", "a", "0", "/a", "{1,1}", ""),
    ("2", "a", "0", "/a", "{1,NULL}", ""),
    ("2", "a", "0", "/a", "{1,5}", ""),
    ("2", "a", "0", "/a", "{1,}", ""),
    ("2", "a", "0", "/a", "{{1}}", ""),
    ("2", "a", "0", "/a", "{1}\n", ""),
    ("2", "a", "0", "/a", "{1}", "{k,uri}"),
    ("2.0", "a", "0", "/a", "{1}", ""),
    ("2", "a", "1234567890", "/a", "{1}", ""),
    ("2", "k" * 65, "0", "/a", "{1}", ""),
    (None, "a", "x", "/a", "bad", ""),
    ("2", "a", "0", None, "{1}", ""),
]
FAMILIES = {
    "zero": '{"z": 5, "a": " +9 "}',
    "by": ' {"reuse": "4", "access": -1}\n',
    "by-sa": '{"reuse": 4}',
    "by-nc": '{"reuse": "2", "access": "6"}',
    "berne": '{"reuse": 0}',
    "draft": "{ }",
    "pending": None,
    "half": '{"reuse": 2.5}',
    "whole": '{"reuse": 4.0}',
    "nothing": '{"reuse": 4, "access": null}',
    "listed": "[4]",
    "wrapped": '[{"reuse": 4}]',
    "nested": '{"reuse": {"a": 1}}',
    "cut": '{"reuse": 4, "access": 9',
    "trailing": '{"reuse": 4} x',
    "twice": '{"reuse": 4},{"reuse": 4}',
    "quoted": "{'reuse': 4}",
    "empty": "",
    "null": "null",
}
LICENSES = [
    ("by", "4.0", "BY 4", "by-nc", None),
    ("by", "4.0", "BY 4", "by", ""),
    ("by", "3.0", "BY 3", "by", "BY 4"),
    ("by-sa", "4.0", "SA 4", "by-sa", " "),
    ("by-nc", "4.0", "NC 4", "by-nc", "by-3.0"),
    ("zero", "1.0", "Zero", "zero", None),
    ("berne", "1971", "Treaty", "berne", "Nowhere"),
    ("implied-xa", None, "Implied A", "zero", "zero-1.0"),
    ("house-a", "1", "House A", "half", None),
    ("house-b", "", "House B", " ", "implied-xa-"),
    ("house-c", "1", "House C", "unheard", None),
    ("by/4.0", "", "Slashed", "berne", None),
    ("twin-a", "1", "Twin West", "draft", None),
    ("twin", "a-1", "Twin East", "pending", None),
    ("twin", "a-1", "Twin North", None, "twin-a-1"),
    ("alias", "1", "zero-1.0", "by", "NC 4"),
    ("self", "1", "Self", "by", "Self"),
    ("ring", "1", "Ring 1", "by", "Ring 2"),
    ("ring", "2", "Ring 2", "by", "ring-1"),
    ("tail", "1", "Tail", "by", "Ring 1"),
    ("nameless", "1", "", "by", None),
    (None, "1", "BY 4", "by", None),
    ("x", "1", None, "by", None),
    ("l" * 33, "1", "Long label", "by", None),
    ("x", "v" * 33, "Long version", "by", None),
    ("x", "2", "𝛼" * 64, "by", None),
    ("x", "3", "n" * 65, "by", None),
]
SPELLINGS = [
    "http://c.example/licenses/by/4.0/",
    " HTTPS://c.example/LICENSES/BY/3.0/legalcode ",
    "by-sa/4.0",
    "zero/1.0",
    "by-nc/4.0",
    "by/4.0",
    "house-a/1",
    "house-b//x",
    "inferring-xa",
    "x/licenses/by/licenses/zero/1.0",
    "http://c.example/licenses//4.0",
    "http://c.example/terms",
    "#n/a",
    "",
    " ",
    "unheard/9",
]
MALFORMED = [
    "",
    " \n",
    "Not found",
    "<article><front>",
    "<article/>tail",
    "<article/><article/>",
    "<article>&nbsp;</article>",
    "<article><x:y/></article>",
    '<article a="1" a="2"/>',
    "<article>\x01</article>",
    '<!DOCTYPE article [<!ENTITY e "x">]><article>&e;</article>',
    "<!doctype article><article/>",
    "<article>𝛼</article> <!DOCTYPE 𝛼 <!DOCTYPE y",
    "<!DOC<!DOCTYPE x>TYPE article><article/>",
]
NOTICES = [
    "",
    "...",
    "Free to <b>copy</b> &amp; share, with credit to the writers.",
    "FREE to copy, share with credit to the writers",
    "Free to copy &amp; share, with credit to the first writers.",
    "a<!-- c -->b<![CDATA[<c>]]>&#13;d<?pi e?>",
    '<a href="x/LICENSES/By-SA/2.5.1" xl:href="/licenses/by/1">x</a>',
    "see /licenses/x_y/1 or /licenses/zero/1.",
    "one<permissions><license xl:href='zero/1.0'>two</license></permissions>three",
]
URNS = [
    "xa;north:act:2020-01-02;1",
    "xa:act:2020:2020-01-02;",
    ";x:act:2020-01-02;01",
    ":act:2020-01-02;1",
    "xa::2020-01-02;1",
    "xa:a ct:2020-01-02;1",
    "xa:act:2020-01-02;1;2",
    "x urn:lex:xa:act:2020-01-02;1",
]
WEEK = timedelta(days=7)
TIMESTAMPS = [
    None,
    START,
    START + timedelta(seconds=1),
    START + WEEK,
    START - WEEK - timedelta(microseconds=1),
]
LABELS = [
    "Road Code",
    "road-code",
    "code",
    "la la",
    "Straße 𝛼 7",
    "İz ΟΔΟΣ",
    "",
    " - ",
    None,
    "the Road Code of 1999",
]
PARAGRAPHS = [
    "See the <ref>ROAD</ref>, code of 1999.",
    "la la la",
    "Road codes",
    "<p>code</p> straße 𝛼 7",
    "İZ οδος",
]
FOLDERS = ["shelf", "shelf", "dépôt one", "closed", "lex:xa", "SHELF", "x"]
FILE_NAMES = ["doc1.xml"] * 12 + [
    "doc2.XML",
    "doc2",
    "d.xml.Xmloc3",
    "a:b é.xml",
    "_x",
    ".x.gz",
    "..",
    "a/b",
    "a\tb",
]
JURISDICTIONS = [
    "xa",
    "xa;north",
    "xa;north;port",
    "xb;;x",
    "xb",
    " xa",
    ";x",
    " ",
    None,
    "xa:act",
]
LAW_TYPES = ["act", "act:2020", "", None]
DOIS = ["10.1/a", " 10.1/A ", "10.1/b", "10.1/c", " "] + [
    f"10.2/{i}" for i in range(25)
]
ISSNS = ["1111-111x", " 2222-2222 ", "3333-3333"] * 20 + [
    '0"\\\t𝛼',
    "",
    "1111-<b>111X</b>",
    *map(str, range(60)),
]
CSV_CELLS = [
    "",
    "",
    " b ",
    '"c,d"',
    '"e\r\nf"',
    '"say ""g"""',
    '""',
    '""""',
    "h\ri",
    "x" * 17,
    "𝛼" * 32,
    *"jklmnopq",
]


def article(
    meta: str = "",
    journal: str = "",
    body: str = "",
    article_type: str | None = "research-article",
) -> str:
    """Build article XML with the given content in ``article-meta``, in ``journal-meta`` and after ``front``."""
    attribute = "" if article_type is None else f' article-type="{article_type}"'
    front = f"<front><journal-meta>{journal}</journal-meta><article-meta>{meta}</article-meta></front>"
    return f'<article xmlns:xl="{XLINK_NS}" xmlns:xlink="urn:other"{attribute}>{front}{body}</article>'


def make_permissions_xml(href: str | None = None, notice: str = "") -> str:
    attribute = "" if href is None else f' xl:href="{href}"'
    return f"<permissions><license{attribute}>{notice}</license></permissions>"


def make_law_xml(*paragraphs: str) -> str:
    body = "".join(f"<section><p>{text}</p></section>" for text in paragraphs)
    return f'<act xmlns="{LAW_NS}"><meta><title>On <b>roads</b> &amp; maps</title></meta><body>{body}</body></act>'


def make_registries() -> dict[str, list]:
    """Build the fixed-size reference tables."""
    return {
        "dtds": DTDS,
        "repositories": REPOSITORIES,
        "journals": [
            ("1111-111X", "by/4.0"),
            ("2222-2222", "#N/A"),
            ("3333-3333", " BY-NC/4.0"),
            ("9999", None),
        ],
        "xpath_rules": [(line, *rule) for line, rule in enumerate(RULES, 1)][::-1],
        "license_families": list(FAMILIES.items()),
        "license_feed": [
            (line, "", *row, "url" if line % 2 else None)
            for line, row in enumerate(LICENSES, 1)
        ],
    }


def tables(seed: int = 1) -> dict[str, list]:
    """Generate all input tables. Values are sampled from small pools, so duplicate and colliding keys are common."""
    rng = random.Random(seed)
    pids = [f"doc{i}" for i in range(150)] + ["act:2020:1", "act:2020:01", "::"]
    citations = [_random_citation(rng, i * 3 - 50) for i in range(700)]
    cited_laws = [
        None,
        "",
        "xa:act:2020:1",
        "xa:act:2020:01",
        "xb:act:2020:",
        "xa::2020:1",
    ]
    return make_registries() | {
        "docs": [
            _random_stored_document(rng, i * 7 - 20, pid) for i, pid in enumerate(pids)
        ],
        "xml_files": [
            _random_delivery(rng, i * 9001) for i in rng.sample(range(-5, 215), 220)
        ],
        "law_docs": [
            _random_law_record(rng, line) for line in rng.sample(range(300), 200)
        ],
        "citations": citations + rng.sample(citations, 40),
        "themes": [
            (i, label, None, rng.choice(cited_laws)) for i, label in enumerate(LABELS)
        ],
        "package_files": [
            (i, *file) for i, file in enumerate(_random_package_files(rng))
        ],
        "law_texts": [
            (i, rng.choice(FOLDERS), rng.choice(pids), _random_document(rng))
            for i in range(80)
        ],
    }


def _random_stored_document(rng: random.Random, doc_id: int, pid: str) -> dict:
    return {
        "doc_id": doc_id,
        "repo_label": rng.choice(FOLDERS),
        "dtd_id": rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
        "repos_pid": pid,
        "xcontent": _random_document(rng),
        "info": rng.choice([None, '{"a": "b,\\"c"}', ' x\r\n"y" ', "\\"]),
        "kx": rng.choice([None, '{"doi": "old"}', "{"]),
        "info_modified": rng.choice(TIMESTAMPS),
    }


def _random_delivery(rng: random.Random, file_id: int) -> dict:
    return {
        "file_id": file_id,
        "domain_dir": rng.choice(["sci", "sci", "law"]),
        "repo_label": rng.choice(FOLDERS),
        "file_name": rng.choice(
            [rng.choice(FILE_NAMES), f"new{rng.randrange(40)}.xml"]
        ),
        "file_text": _random_file_text(rng),
        "modified_at": rng.choice(TIMESTAMPS),
    }


def _random_law_record(rng: random.Random, line_id: int) -> dict:
    url = f" https://x.example/urn:lex:{rng.choice(URNS)}" + rng.choice([" ", "", "\n"])
    return {
        "line_id": line_id,
        "country": rng.choice(["xa", "xa", "xb", "XA", " ", None]),
        "doc_type": rng.choice(LAW_TYPES),
        "doc_year": rng.choice(["2020", " 2020", "20x0", None]),
        "doc_code": rng.choice(["1", "01", "", "c" * 252]),
        "license": rng.choice([*SPELLINGS, None]),
        "licensemode": rng.choice([" Explicit", "implicit", "", None]),
        "url_html": rng.choice([None, "", url, url]),
        "url_pdf": rng.choice(["", " ", None, "https://pdf.example/"]),
        "recorded_at": rng.choice(TIMESTAMPS),
    }


def _random_citation(rng: random.Random, citation_id: int) -> dict:
    return {
        "citation_id": citation_id,
        "jurisdiction": rng.choice(JURISDICTIONS),
        "doc_type": rng.choice(LAW_TYPES),
        "doc_year": rng.choice(["2020", " 2020"]),
        "doc_code": rng.choice(["1", "01", ""]),
        "theme_id": rng.choice([*range(13), None]),
        "is_open": rng.choice(["yes", " YES", "yes", "yes", "yes", "No ", "", None]),
        "citation_mechanism": rng.choice(["cite", " Vague", "cite-label", "x", None]),
        "citation_rule": rng.choice(
            ["obligation", " Obligation", "voluntary", "", None]
        ),
        "citation_text": rng.choice(["must use Road Code", "may", "?", " ", None]),
        "recorded_at": rng.choice(TIMESTAMPS),
    }


def _random_document(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(
            [
                *MALFORMED,
                None,
                None,
                '<article xmlns="urn:other"/>',
                "<act><p>Road Code</p></act>",
            ]
        )
    if rng.random() < 0.15:
        text = make_law_xml(*rng.choices([*PARAGRAPHS, ""], k=4))
        return rng.choice(
            [
                text,
                text.replace("<", "<l:")
                .replace("<l:/", "</l:")
                .replace("xmlns=", "xmlns:l="),
            ]
        )
    return _random_article(rng)


def _random_article(rng: random.Random) -> str:
    choice = rng.choice

    def random_xml(template: str, *value_pools: list[str], max_count: int = 2) -> str:
        return "".join(
            template.format(*map(choice, value_pools))
            for _ in range(rng.randint(0, max_count))
        )

    hrefs = [None, None, choice(SPELLINGS), choice(SPELLINGS[:6])]
    meta = [
        random_xml(
            '<article-id pub-id-type="{}">{}</article-id>',
            ["doi", "doi", "other"],
            DOIS,
        ),
        random_xml(
            "<article-title>{}</article-title>",
            ["", " A, <i>b</i> &quot;c&quot;&#13;&#10;", "Reply", "null"],
        ),
        random_xml(
            "<pub-date><year>{}</year></pub-date>",
            ["1973", " 1974 ", "2020", "2021", "0999", "20201", "٢٠٢٠"],
        ),
        random_xml(
            "<fpage>{}</fpage><lpage>{}</lpage>",
            ["1", " +2 ", "e1"],
            ["2", "2", "9", ""],
        ),
        random_xml(
            "{}", [make_permissions_xml(href, choice(NOTICES)) for href in hrefs]
        ),
        choice(
            [
                "",
                "",
                "",
                '<permissions><license href="/licenses/by/2.0" xlink:href="x"/>after</permissions>',
            ]
        ),
        choice(
            [
                "",
                "",
                "<abstract/>",
                '<abstract xml:lang="en"><p xl:a="b">x &lt; y</p></abstract>z<abstract/>',
            ]
        ),
    ]
    journal = random_xml("<issn>{}</issn>", ISSNS)
    journal += choice(
        ["", '<journal-id journal-id-type="publisher-id">j<![CDATA[&]]>k</journal-id>']
    )
    references = random_xml(
        '<ref><x><pub-id pub-id-type="doi">{}</pub-id></x></ref>', DOIS, max_count=5
    )
    article_type = choice(["research-article"] * 3 + [" Letter", "", None])
    return article("".join(meta), journal, f"<back>{references}</back>", article_type)


def _random_file_text(rng: random.Random) -> str | None:
    text = _random_document(rng)
    doctypes = [
        DOCTYPE,
        DOCTYPE.replace(" ", "\r\n\t ", 1),
        "article-v2",
        "article-v3",
        "act-v1",
        " ",
        "article-v1 ",
    ]
    prolog = rng.choice(["", '<?xml version="1.0" encoding="ISO-8859-1"?>\v\f\n'])
    declaration = rng.choice(
        ["", *[f"{prolog}<!DOCTYPE\n{doctype}>" for doctype in doctypes]]
    )
    return text and declaration + text + rng.choice(
        ["", "\n", "", "<!-- \t<!DOCTYPE article-v1> --> "]
    )


def _random_package_files(rng: random.Random) -> list[tuple]:
    paths = [
        "data/laws.csv",
        "data/sci_repos.csv",
        "data/law_repos.csv",
        "data/journals.csv",
    ]
    files = []
    for package in [f"p{i}" for i in range(40)]:
        resources = []
        for path in paths:
            fields, text = _random_csv(rng)
            if rng.random() < 0.85:
                resources.append({"path": path, "schema": {"fields": fields}})
            if rng.random() < 0.9:
                files.append((package, path, rng.choice([None, ""] + [text] * 12)))
        resources += [
            {"path": None},
            {"path": rng.choice(paths)},
            {"path": "extra.csv"},
        ]
        text = json.dumps({"resources": resources})
        if rng.random() < 0.9:
            descriptor = rng.choice(
                [text[:-1], text + "}", f"[{text}]", None] + [text] * 20
            )
            files.append((package, "datapackage.json", descriptor))
    return rng.sample(files, len(files))


def _random_csv(rng: random.Random) -> tuple[list[dict], str]:
    master_cols = ["Label", "name", "repo-refID", "url", "more"][
        : rng.choice([4, 4, 4, 4, 0, 1, 5])
    ]
    extra_cols = rng.choice(
        [[], ["Country", "url-dft-license"], ["country", "COUNTRY"]]
    )
    fields = [{"name": name, "role": "master"} for name in master_cols] + [
        {"name": name} for name in extra_cols
    ]
    valid_header = [f'"{name.upper()}"' for name in master_cols] + ["any"]
    header = rng.choice([master_cols[:-1], [" label"]] + [valid_header] * 8)
    field_counts = [len(fields)] * 5 + [0, 1, len(fields) + 1]
    records = [header] + [
        rng.choices(CSV_CELLS, k=rng.choice(field_counts))
        for _ in range(rng.randint(0, 6))
    ]
    line_sep = rng.choice(["\n", "\r\n"])
    return fields, line_sep.join(map(",".join, records)) + line_sep * rng.randint(0, 2)
