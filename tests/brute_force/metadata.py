"""Brute-force reference implementations of the XPath rule, metadata extraction and XML load jobs."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cache
from json import dumps, loads
from types import SimpleNamespace

from clearshelf.plans.registries_sql import RULE_LOAD_SQL
from tests.brute_force.basics import (
    NAMESPACES,
    attributes,
    elements,
    first,
    group_by,
    parse_xml,
    public_id,
    safe_divide,
    select,
    split_doctype,
    node_text,
    select_texts,
)

KEYS = ["journal_acronym", "doi", "article_type", "article_title", "license_url"]
RUN_TIME = datetime(2024, 5, 1, tzinfo=UTC)


@cache
def rules(data):
    paths = {row.line_id: row.xpath_str for row in data.xpath_rules}
    loaded_rules = [
        SimpleNamespace(**row)
        for row in data.sql(RULE_LOAD_SQL).to_pylist()
        if row["status"] == "loaded"
    ]
    for rule in loaded_rules:
        rule.path, rule.bound = paths[rule.line_id], dict(
            pair.split("=", 1) for pair in rule.bindings or []
        )
    return sorted(loaded_rules, key=lambda rule: rule.line_id)


@cache
def extract_rule_values(data, text, dtd_id, group=1):
    """Apply a rule group to the XML text and return the extracted values as a dict."""
    rules_by_key = {
        rule.jkey: rule
        for rule in rules(data)
        if rule.jkey_group == group and dtd_id in rule.dtd_ids
    }
    values = {}
    for key, rule in rules_by_key.items() if parse_xml(text) else []:
        nodes = select(parse_xml(text), rule.path, rule.bound)
        if nodes is None:
            continue
        if rule.transducer in (4, 5, 6, 7):
            values[key] = "".join(map(node_text, nodes))
        elif rule.transducer in (1, 3) or (rule.transducer in (0, 2) and nodes):
            values[key] = node_text(nodes[0]) if nodes else ""
    return values


@cache
def validate_files(data):
    files = []
    for file in sorted(data.xml_files, key=lambda file: file.file_id):
        doctype, body = split_doctype(file.file_text)
        matching_dtd_ids = [
            dtd.dtd_id
            for dtd in data.dtds
            if doctype in (dtd.dtd_label, dtd.dtd_doctype_string)
        ]
        dtd_id = min(matching_dtd_ids, default=None) if doctype.strip(" ") else None
        error_flags = {
            "empty": not file.file_text,
            "malformed": not parse_xml(body),
            "unknown_repo": file.repo_label
            not in {repo.repo_label for repo in data.repositories},
            "unknown_dtd": doctype.strip(" ") and dtd_id is None,
        }
        reason = first(name for name, failed in error_flags.items() if failed)
        values = extract_rule_values(data, body, dtd_id)
        files.append(
            SimpleNamespace(
                **vars(file), body=body, dtd_id=dtd_id, reason=reason, values=values
            )
        )
    return files


def get_latest_valid_files(data):
    return {public_id(file): file for file in validate_files(data) if not file.reason}


def parse_well_formed_docs(data):
    return [
        (doc, parse_xml(doc.xcontent)) for doc in data.docs if parse_xml(doc.xcontent)
    ]


def summarize_element(element):
    return (
        (node_text(element), len(elements(element)), len(attributes(element)))
        if element
        else (None, None, None)
    )


def xml_corpus_load(data):
    for pid, file in get_latest_valid_files(data).items():
        yield pid, file.file_id, file.repo_label, file.dtd_id, len(file.body), *map(
            file.values.get, KEYS
        )


def stream_doc_upsert(data):
    counts = Counter(
        public_id(file) for file in validate_files(data) if not file.reason
    )
    for pid, file in get_latest_valid_files(data).items():
        metadata = file.values.get("article_type"), file.values.get("license_url")
        yield pid, file.file_id, file.repo_label, file.dtd_id, *metadata, counts[pid]


def doc_upsert(data):
    """Yield the expected rows after the upsert, with None in place of newly generated IDs."""
    existing = {doc.repos_pid: doc for doc in data.docs}
    incoming = get_latest_valid_files(data)
    for pid, file in incoming.items():
        change = (
            (existing[pid].doc_id, "updated") if pid in existing else (None, "inserted")
        )
        yield pid, *change, file.repo_label, file.dtd_id, len(
            file.body
        ), None, file.values.get("license_url"), RUN_TIME
    for pid, doc in existing.items():
        if pid not in incoming:
            size = None if doc.xcontent is None else len(doc.xcontent)
            yield pid, doc.doc_id, "kept", doc.repo_label, doc.dtd_id, size, doc.info, None, doc.info_modified


def corpus_load_resume(data):
    latest_ids = {file.file_id for file in get_latest_valid_files(data).values()}
    for label, files in group_by(
        validate_files(data), lambda file: file.repo_label
    ).items():
        rejected_count = sum(bool(file.reason) for file in files)
        loaded_ids = latest_ids & {file.file_id for file in files}
        yield label, len(files), rejected_count, len(files) - rejected_count - len(
            loaded_ids
        ), len(loaded_ids), max(loaded_ids, default=None)


def strict_corpus_load(data):
    for folder, files in group_by(
        validate_files(data), lambda file: (file.domain_dir, file.repo_label)
    ).items():
        files.sort(key=lambda file: (file.file_name, file.file_id))
        invalid = first(file for file in files if file.reason)
        load_result = (
            (files.index(invalid), invalid.file_id, invalid.file_name, invalid.reason)
            if invalid
            else (len(files), None, None, None)
        )
        yield *folder, len(files), *load_result


def harvest_license_audit(data):
    for label, files in group_by(
        get_latest_valid_files(data).values(), lambda file: file.repo_label
    ).items():
        audited_count = sum("license_url" in file.values for file in files)
        unlicensed_types = [
            file.values.get("article_type")
            for file in files
            if file.values.get("license_url") == ""
        ]
        yield label, len(files), audited_count, len(
            unlicensed_types
        ), unlicensed_types.count("research-article"), safe_divide(
            len(unlicensed_types), audited_count
        )


def xml_validate(data):
    """Yield each file's validation result, omitting the error message."""
    for file in validate_files(data):
        document = parse_xml(file.body)
        yield file.file_id, (
            "ok" if document else file.reason
        ), document and document.documentElement.localName


def stream_load_counts(data):
    timestamped_files = [file for file in validate_files(data) if file.modified_at]
    for key, files in group_by(
        timestamped_files, lambda file: (file.repo_label, file.modified_at.date())
    ).items():
        reasons = [file.reason for file in files]
        total_bytes = sum(len((file.file_text or "").encode()) for file in files)
        yield *key, len(files), reasons.count("empty"), reasons.count(
            "malformed"
        ), total_bytes


def extract_metadata(data):
    for doc in data.docs:
        for group in {rule.jkey_group for rule in rules(data)}:
            yield from (
                (doc.doc_id, group, *item)
                for item in extract_rule_values(
                    data, doc.xcontent, doc.dtd_id, group
                ).items()
            )


def public_id_collisions(data):
    existing_labels = {doc.repos_pid: doc.repo_label for doc in data.docs}
    for pid, files in group_by(
        [file for file in validate_files(data) if not file.reason], public_id
    ).items():
        labels = sorted(
            {existing_labels.get(pid), *[file.repo_label for file in files]} - {None}
        )
        if len(labels) > 1:
            distinct_bodies = {file.body for file in files}
            yield pid, labels, existing_labels.get(pid), files[-1].repo_label, len(
                files
            ), len(distinct_bodies)


def parse_cached_metadata(doc):
    return loads(doc.kx) if doc.kx and doc.kx.endswith("}") else {}


def metadata_cache_drift(data):
    state_counts = defaultdict(Counter)
    for doc in data.docs:
        cached = parse_cached_metadata(doc)
        extracted = extract_rule_values(data, doc.xcontent, doc.dtd_id)
        for key in {*cached, *extracted}:
            freshness = "current" if cached.get(key) == extracted.get(key) else "stale"
            state = (
                "obsolete"
                if key not in extracted
                else "missing" if key not in cached else freshness
            )
            state_counts[doc.repo_label, key][state] += 1
    for group, counts in state_counts.items():
        yield *group, counts["current"], counts["stale"], counts["missing"], counts[
            "obsolete"
        ]


def metadata_refresh(data):
    covered_dtd_ids = {
        dtd_id
        for rule in rules(data)
        if rule.jkey_group == 1
        for dtd_id in rule.dtd_ids
    }
    for doc in data.docs:
        values = map(extract_rule_values(data, doc.xcontent, doc.dtd_id).get, KEYS)
        yield doc.doc_id, doc.repos_pid, bool(
            parse_xml(doc.xcontent)
        ) and doc.dtd_id in covered_dtd_ids, *values, doc.info_modified


def metadata_refresh_range(data):
    ids = [doc.doc_id for doc in data.docs]
    for doc in data.docs:
        values = extract_rule_values(data, doc.xcontent, doc.dtd_id)
        if doc.doc_id <= (min(ids) + max(ids)) // 2:
            yield doc.doc_id, True, None, values.get("doi"), values.get(
                "license_url"
            ), doc.info_modified
        else:
            yield doc.doc_id, False, doc.kx, None, None, doc.info_modified


def doc_listing(data):
    for doc in data.docs:
        if doc.xcontent is not None:
            values = extract_rule_values(data, doc.xcontent, doc.dtd_id)
            yield doc.doc_id, doc.repos_pid, values.get("article_type"), values.get(
                "article_title"
            )


def research_abstracts(data):
    """Yield the abstract of each research article, omitting its XML markup."""
    for doc, document in parse_well_formed_docs(data):
        if (
            extract_rule_values(data, doc.xcontent, doc.dtd_id).get("article_type")
            == "research-article"
        ):
            text, element_count, _ = summarize_element(
                first(select(document, "//front//abstract[1]"))
            )
            yield doc.doc_id, doc.repo_label, doc.repos_pid, text, element_count


def missing_license_audit(data):
    """Yield documents with an empty license URL, omitting the license notice's XML markup."""
    for doc, document in parse_well_formed_docs(data):
        if extract_rule_values(data, doc.xcontent, doc.dtd_id).get("license_url") == "":
            notice = first(select_texts(document, "//front//permissions[1]/license[1]"))
            yield doc.doc_id, doc.repo_label, doc.repos_pid, doc.xcontent, notice


def stored_cache_audit(data):
    merged = {
        doc.repos_pid: (doc.repo_label, doc.xcontent, parse_cached_metadata(doc))
        for doc in data.docs
    }
    merged |= {
        pid: (file.repo_label, file.body, file.values)
        for pid, file in get_latest_valid_files(data).items()
    }
    for pid, (label, xml, values) in merged.items():
        article_type, title, license_url = map(
            values.get, ["article_type", "article_title", "license_url"]
        )
        paths = {
            "//front//abstract[1]": article_type == "research-article",
            "//front//permissions[1]/license[1]": license_url == "",
        }
        abstract, notice = (
            (
                first(select_texts(parse_xml(xml), path))
                if paths[path] and parse_xml(xml)
                else None
            )
            for path in paths
        )
        if xml is not None:
            yield pid, label, article_type, title, license_url, abstract, license_url == "", notice


def xpath_modes(data):
    def to_json_string(text):
        return None if text is None else dumps(text, ensure_ascii=False)

    for doc in data.docs:
        matches = parse_xml(doc.xcontent) and select_texts(
            parse_xml(doc.xcontent), "//journal-meta/issn/text()"
        )
        first_match = first(matches or [])
        concatenated = None if matches is None else "".join(matches)
        yield doc.doc_id, first_match, first_match or "", to_json_string(
            first_match
        ), to_json_string(first_match or ""), concatenated, concatenated, *[
            to_json_string(concatenated)
        ] * 3, first_match, None


def xpath_first(data):
    return [row[:3] for row in xpath_modes(data)]


def xpath_all(data):
    for doc in data.docs:
        yield doc.doc_id, parse_xml(doc.xcontent) and "".join(
            select_texts(parse_xml(doc.xcontent), "//front//article-title//text()")
        )


def xpath_namespaced(data):
    for doc, document in parse_well_formed_docs(data):
        license_attrs = [
            attr
            for element in select(document, "//permissions/license")
            for attr in attributes(element)
        ]
        other_namespace_count = sum(
            attr.localName == "href" and attr.namespaceURI != NAMESPACES["k"]
            for attr in license_attrs
        )
        title = first(select_texts(document, "/w:act/w:meta/w:title"))
        yield doc.doc_id, select_texts(
            document, "//permissions/license/@k:href"
        ), other_namespace_count, title


def xpath_fragment(data):
    """Yield a summary of each license element, omitting its XML markup."""
    for doc, document in parse_well_formed_docs(data):
        for position, element in enumerate(
            select(document, "//permissions/license"), 1
        ):
            yield doc.doc_id, position, *summarize_element(element)


def rule_coverage(data):
    for rule in rules(data):
        covered_docs = [
            (doc.repo_label, document)
            for doc, document in parse_well_formed_docs(data)
            if doc.dtd_id in rule.dtd_ids
        ]
        for label, docs in group_by(covered_docs, lambda pair: pair[0]).items():
            histogram = Counter(
                min(2, len(select(document, rule.path, rule.bound) or []))
                for _, document in docs
            )
            yield rule.line_id, label, rule.jkey, len(docs), histogram[0], histogram[
                1
            ], histogram[2], 1 - histogram[0] / len(docs)


def rule_change_impact(data):
    for doc in data.docs:
        old, new = (
            extract_rule_values(data, doc.xcontent, doc.dtd_id, group)
            for group in (1, 3)
        )
        for key in {*old, *new}:
            if old.get(key) != new.get(key):
                change = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "changed"
                )
                yield doc.doc_id, key, doc.repo_label, old.get(key), new.get(
                    key
                ), change


def xml_path_profile(data):
    def get_path(node):
        return (
            f"{get_path(node.parentNode)}/{node.localName}" if node.parentNode else ""
        )

    def list_paths(element):
        return [
            get_path(element),
            *[f"{get_path(element)}/@{attr.localName}" for attr in attributes(element)],
        ]

    for label, docs in group_by(
        parse_well_formed_docs(data), lambda pair: pair[0].repo_label
    ).items():
        path_counts = [
            Counter(
                path for element in elements(document) for path in list_paths(element)
            )
            for _, document in docs
        ]
        for path in set().union(*path_counts):
            occurrences = [counts[path] for counts in path_counts if counts[path]]
            yield label, path, len(occurrences), sum(occurrences), max(
                occurrences
            ), len(occurrences) / len(docs)
