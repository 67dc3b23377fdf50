"""Brute-force reference implementations of the article and journal licensing jobs."""

import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import groupby
from statistics import fmean
from types import SimpleNamespace

from clearshelf.plans.licensing_sql import LAW_EFFECTIVE_LICENSE_SQL
from clearshelf.plans.registries_sql import FAMILY_DEGREES_SQL
from tests.brute_force.basics import (
    attributes,
    elements,
    first,
    normalize_text,
    group_by,
    has_root,
    parse_int,
    parse_xml,
    public_id,
    safe_divide,
    select,
    select_texts,
)
from tests.brute_force.metadata import validate_files


def parse_license_key(spelling):
    name = normalize_text(spelling)
    if "/licenses/" in name:
        name = name.partition("/licenses/")[2]
    elif name == "#n/a" or "://" in name:
        return None
    label, version, *_ = (
        re.sub("^(inferring|inferredlicense)-", "implied-", name) + "/"
    ).split("/")
    return (f"{label}/{version}" if version else label) if label else None


@cache
def get_family_and_degree(data, key):
    label, _, version = (key or "").partition("/")
    rows = [
        row
        for row in data.license_feed
        if key and (row.id_label, row.id_version or "") == (label, version)
    ]
    family = max(rows, key=lambda row: row.line_id).fam_name if rows else None
    return (
        (family, first(degrees(data)[family] or []))
        if family in degrees(data)
        else (None, None)
    )


@cache
def degrees(data):
    return {
        row["fam_name"]: row["degrees"]
        for row in data.sql(FAMILY_DEGREES_SQL).to_pylist()
    }


def get_degree(data, key):
    return get_family_and_degree(data, key)[1]


def is_open(degree):
    return degree is not None and degree >= 4


def extract_license_links(document):
    return [
        href for href in select_texts(document, "//permissions/license/@k:href") if href
    ]


def most_common(keys):
    return min(Counter(keys).items(), key=lambda item: (-item[1], item[0]))


@cache
def articles(data):
    journal_licenses = {
        journal.jou_id: parse_license_key(journal.jou_dft_license)
        for journal in data.journals
    }
    repositories = {repo.repo_label: repo for repo in data.repositories}
    rows = []
    for doc in data.docs:
        if has_root(xml := parse_xml(doc.xcontent), "article"):
            row = SimpleNamespace(
                **vars(doc), xml=xml, links=extract_license_links(xml)
            )
            row.issns = [
                text.strip(" ").upper()
                for text in select_texts(xml, "//journal-meta/issn")
            ]
            row.jou_id = first(issn for issn in row.issns if issn in journal_licenses)
            row.link_key, row.journal_key = parse_license_key(
                first(row.links)
            ), journal_licenses.get(row.jou_id)
            row.doi = (
                normalize_text(
                    first(select_texts(xml, "//article-id[@pub-id-type='doi']"))
                )
                or None
            )
            year = normalize_text(first(select_texts(xml, "//pub-date/year")))
            row.year = int(year) if re.fullmatch("[0-9]{4}", year) else None
            repo = repositories.get(doc.repo_label)
            candidates = {
                "explicit": row.link_key,
                "journal": row.journal_key,
                "repository": repo and parse_license_key(repo.dft_license),
                "berne": repo
                and normalize_text(repo.berne_conv) == "yes"
                and "berne/1971",
            }
            row.origin, row.license_key = first(
                item for item in candidates.items() if item[1]
            ) or ("unknown", None)
            row.degree = get_degree(data, row.license_key)
            rows.append(row)
    return rows


def laws(data):
    return [
        SimpleNamespace(**row)
        for row in data.sql(LAW_EFFECTIVE_LICENSE_SQL).to_pylist()
    ]


def delivered_articles(data):
    files = [
        file
        for file in validate_files(data)
        if has_root(parse_xml(file.body), "article")
    ]
    return [
        SimpleNamespace(
            **vars(file),
            key=parse_license_key(first(extract_license_links(parse_xml(file.body)))),
        )
        for file in files
    ]


def license_normalize(data):
    spelling_counts = Counter(("article", first(row.links)) for row in articles(data))
    spelling_counts.update(("journal", row.jou_dft_license) for row in data.journals)
    spelling_counts.update(("repository", row.dft_license) for row in data.repositories)
    spelling_counts.update(("law", row.license) for row in data.law_docs)
    for (source, spelling), count in spelling_counts.items():
        if spelling is not None:
            yield source, spelling, count, parse_license_key(
                spelling
            ), *get_family_and_degree(data, parse_license_key(spelling))


def effective_license(data):
    return [
        (a.doc_id, a.repo_label, a.jou_id, a.origin, a.license_key, a.degree)
        for a in articles(data)
    ]


def openness_profile(data):
    for domain, rows in {"sci": articles(data), "law": laws(data)}.items():
        for label, docs in group_by(rows, lambda row: row.repo_label).items():
            known_degrees = [doc.degree for doc in docs if doc.degree is not None]
            open_origins = [doc.origin for doc in docs if is_open(doc.degree)]
            stats = (
                (
                    len(open_origins) / len(known_degrees),
                    min(known_degrees),
                    fmean(known_degrees),
                    max(known_degrees),
                )
                if known_degrees
                else [None] * 4
            )
            yield domain, label, len(docs), len(known_degrees), len(
                open_origins
            ), open_origins.count("explicit"), *stats


def license_distribution(data):
    records = [
        ("article", row.repo_label, row.license_key or "", row.origin)
        for row in articles(data)
    ]
    records += [
        ("law", row.repo_label, row.license_key or "", row.origin) for row in laws(data)
    ]
    for key in [
        parse_license_key(journal.jou_dft_license) for journal in data.journals
    ]:
        records.append(("journal", "all", key or "", "journal" if key else "unknown"))
    totals = Counter(record[:2] for record in records)
    return [
        (*record, count, count / totals[record[:2]])
        for record, count in Counter(records).items()
    ]


def license_coherence(data):
    for row in articles(data):
        article_degree = get_degree(data, row.link_key)
        journal_degree = get_degree(data, row.journal_key)
        if row.link_key and row.link_key == row.journal_key:
            status = "same"
        elif article_degree is None or journal_degree is None:
            status = "not_comparable"
        else:
            status = (
                "more_open"
                if article_degree > journal_degree
                else "less_open" if article_degree < journal_degree else "same"
            )
        yield row.doc_id, row.jou_id, row.link_key, row.journal_key, article_degree, journal_degree, status


def openness_trend(data):
    for label, rows in group_by(
        [a for a in articles(data) if a.year is not None], lambda a: a.repo_label
    ).items():
        previous_share = None
        for year in sorted({row.year for row in rows}):
            open_flags = [is_open(row.degree) for row in rows if row.year == year]
            change = (
                None if previous_share is None else fmean(open_flags) - previous_share
            )
            cumulative_share = fmean(
                is_open(row.degree) for row in rows if row.year <= year
            )
            yield label, year, len(open_flags), sum(open_flags), (
                previous_share := fmean(open_flags)
            ), change, cumulative_share


def berne_term_expiry(data):
    for row in articles(data):
        if row.origin == "berne":
            expiry_year = None if row.year is None else row.year + 50
            status = (
                "undated"
                if expiry_year is None
                else "expired" if expiry_year < 2024 else "protected"
            )
            yield row.doc_id, row.repo_label, row.repos_pid, row.year, expiry_year, status


def open_corpus_export(data):
    for row in articles(data):
        if is_open(degree := get_degree(data, row.link_key)):
            size = len(row.xcontent.encode())
            checksum = sha256(row.xcontent.encode()).hexdigest()
            yield row.doc_id, row.repo_label, row.repos_pid, row.link_key, degree, size, checksum


def package_export(data):
    dtd_labels = {dtd.dtd_id: dtd.dtd_label for dtd in data.dtds}
    for doc in data.docs:
        title = parse_xml(doc.xcontent) and first(
            select_texts(parse_xml(doc.xcontent), "//front//article-title")
        )
        yield doc.repos_pid, doc.repo_label, dtd_labels.get(
            doc.dtd_id, ""
        ), title or "", doc.info or ""


def prose_license_recovery(data):
    def extract_license_keys(values):
        matches = [
            re.search(r"(?ai)/licenses/([a-z0-9-]+/\d+(\.\d+)?)", value)
            for value in values
        ]
        return [match[1].lower() for match in matches if match]

    for row in articles(data):
        if not row.links:
            license_elements = [
                node
                for element in select(row.xml, "//permissions/license")
                for node in elements(element)
            ]
            href_keys = [
                extract_license_keys(
                    a.value for a in attributes(element) if a.localName == "href"
                )
                for element in license_elements
            ]
            candidates = [("attribute", min(keys)) for keys in href_keys if keys]
            candidates += [
                ("text", key)
                for key in extract_license_keys(
                    select_texts(row.xml, "//permissions/license")
                )
            ]
            yield row.doc_id, row.repo_label, *(first(candidates) or ("none", None))


def missing_license_proposals(data):
    notice_keys = {row[0]: row[-1] for row in prose_license_recovery(data)}
    for row in articles(data):
        if not row.links:
            mirror_keys = {
                mirror.link_key
                for mirror in articles(data)
                if row.doi and mirror.doi == row.doi
            } - {None}
            mirror_key = first(mirror_keys) if len(mirror_keys) == 1 else None
            candidates = [
                (notice_keys[row.doc_id], "notice"),
                (mirror_key, "mirror"),
                (row.journal_key, "journal"),
            ]
            proposals = [candidate for candidate in candidates if candidate[0]]
            yield row.doc_id, row.repo_label, *(
                first(proposals) or (None, "none")
            ), len(dict(proposals)) > 1


def multi_license_conflicts(data):
    for row in articles(data):
        if len(row.links) > 1:
            keys = sorted(set(map(parse_license_key, row.links)) - {None})
            known_degrees = {get_degree(data, key) for key in keys} - {None}
            status = (
                "degree_conflict"
                if len(known_degrees) > 1
                else "different_licenses" if len(keys) > 1 else "agree"
            )
            yield row.doc_id, len(row.links), keys, min(
                known_degrees, default=None
            ), max(known_degrees, default=None), status


def mirror_license_conflicts(data):
    for doi, mirrors in group_by(articles(data), lambda row: row.doi).items():
        if doi and len(mirrors) > 1:
            keys = sorted({row.link_key for row in mirrors} - {None})
            unlicensed_count = sum(not row.link_key for row in mirrors)
            status = (
                "conflict"
                if len(keys) > 1
                else (
                    "none"
                    if not keys
                    else "incomplete" if unlicensed_count else "agree"
                )
            )
            yield doi, len(mirrors), len(
                {row.repo_label for row in mirrors}
            ), keys, unlicensed_count, status


def journal_default_review(data):
    for journal in data.journals:
        default_key = parse_license_key(journal.jou_dft_license)
        if keys := [
            row.link_key
            for row in articles(data)
            if row.jou_id == journal.jou_id and row.link_key
        ]:
            top_key, count = most_common(keys)
            status = (
                "proposed"
                if not default_key
                else "confirmed" if default_key == top_key else "contradicted"
            )
            yield journal.jou_id, default_key, len(keys), top_key, count / len(
                keys
            ), status
        else:
            yield journal.jou_id, default_key, 0, None, None, "no_evidence"


def journal_license_switches(data):
    complete_rows = [
        row
        for row in articles(data)
        if None not in (row.jou_id, row.year, row.link_key)
    ]
    for jou_id, rows in group_by(complete_rows, lambda row: row.jou_id).items():
        rows_by_year, previous_key = group_by(rows, lambda row: row.year), None
        top_key_by_year = {
            year: most_common(row.link_key for row in year_rows)[0]
            for year, year_rows in rows_by_year.items()
        }
        for key, run in groupby(sorted(rows_by_year), top_key_by_year.get):
            years = list(run)
            yield jou_id, years[0], years[-1], key, previous_key, sum(
                len(rows_by_year[year]) for year in years
            )
            previous_key = key


def journal_identity(data):
    article_issns = [set(row.issns) - {""} for row in articles(data)]
    components = []
    for issns in article_issns:
        overlapping = [component for component in components if component & issns]
        components = [
            component for component in components if not component & issns
        ] + [issns.union(*overlapping)]
    journal_ids = {journal.jou_id for journal in data.journals}
    for component in components:
        jou_id = min(component & journal_ids, default=None)
        for issn in component:
            yield issn, min(component), len(component), sum(
                issn in issns for issns in article_issns
            ), jou_id


def reference_openness(data):
    articles_by_doi = group_by(
        [row for row in articles(data) if row.degree is not None], lambda row: row.doi
    )
    for row in articles(data):
        if is_open(row.degree):
            cited_dois = set(
                map(
                    normalize_text,
                    select_texts(row.xml, "//ref//pub-id[@pub-id-type='doi']"),
                )
            ) - {"", row.doi}
            open_flags = [
                max(mirror.degree for mirror in articles_by_doi[doi]) >= 4
                for doi in cited_dois
                if doi in articles_by_doi
            ]
            closed_count = open_flags.count(False)
            yield row.doc_id, len(cited_dois), sum(open_flags), closed_count, len(
                cited_dois
            ) - len(open_flags), safe_divide(closed_count, len(open_flags))


def article_type_suspects(data):
    for row in articles(data):
        first_page, last_page = (
            parse_int(first(select_texts(row.xml, f"//article-meta/{name}")))
            for name in ("fpage", "lpage")
        )
        is_research = select_texts(row.xml, "/*/@article-type") == ["research-article"]
        is_short = (
            None not in (first_page, last_page) and 0 <= last_page - first_page < 2
        )
        if is_research and is_short and not select(row.xml, "//front//abstract"):
            title = first(select_texts(row.xml, "//front//article-title"))
            yield row.doc_id, row.repos_pid, title, last_page - first_page + 1, len(
                select(row.xml, "//ref")
            )


def license_history(data):
    for pid, files in group_by(delivered_articles(data), public_id).items():
        runs = [list(run) for _, run in groupby(files, lambda file: file.key)]
        for version, run in enumerate(runs, 1):
            next_file_id = runs[version][0].file_id if version < len(runs) else None
            yield pid, version, run[0].key, run[0].file_id, next_file_id, run[
                0
            ].modified_at, len(run)


def stream_license_changes(data):
    for pid, files in group_by(delivered_articles(data), public_id).items():
        old, new = files[0], files[-1]
        old_degree = get_degree(data, old.key)
        new_degree = get_degree(data, new.key)
        if None in (old_degree, new_degree):
            direction = (
                "added"
                if not old.key
                else "removed" if not new.key else "not_comparable"
            )
        else:
            direction = (
                "more_open"
                if new_degree > old_degree
                else "less_open" if new_degree < old_degree else "same_degree"
            )
        if old.key != new.key:
            yield pid, old.file_id, new.file_id, old.key, new.key, direction


def stream_missing_license_alerts(data):
    return {
        (
            file.repo_label,
            file.file_name,
            sha256(file.file_text.encode()).hexdigest(),
            first(select_texts(parse_xml(file.body), "//front//article-title")),
        )
        for file in delivered_articles(data)
        if not extract_license_links(parse_xml(file.body))
    }
