"""Reference implementations for the law citation graph and theme label matching in law texts."""

from collections import Counter

from tests.brute_force.basics import (
    NAMESPACES,
    normalize_text,
    group_by,
    has_root,
    parse_xml,
    select_texts,
    split_words,
)


def citing_law_key(citation):
    country = (citation.jurisdiction or "").split(";")[0]
    return ":".join(
        part or ""
        for part in (country, citation.doc_type, citation.doc_year, citation.doc_code)
    )


def law_edges(data, citations):
    law_by_theme = {
        theme.theme_id: theme.law_key
        for theme in data.themes
        if theme.law_key is not None
    }
    edges = {
        (citing_law_key(row), law_by_theme[row.theme_id])
        for row in citations
        if row.theme_id in law_by_theme
    }
    return {(source, target) for source, target in edges if source != target}


def distances(edges, target_nodes):
    depths, frontier, depth = {}, set(target_nodes), 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            source for source, target in edges if target in frontier
        } - set(depths), depth + 1
    return depths


def page_rank(edges, iterations=20, damping=0.85):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contribs = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target in edges:
            contribs[target] += scores[source] / out_degree[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contrib
            for node, contrib in contribs.items()
        }
    return [
        (node, score, in_degree[node], out_degree[node])
        for node, score in scores.items()
    ]


def transitive_coherence(data):
    obligations = [
        row
        for row in data.citations
        if normalize_text(row.citation_rule) == "obligation"
    ]
    edges = law_edges(data, obligations)
    depths = distances(
        edges,
        {
            citing_law_key(row)
            for row in obligations
            if normalize_text(row.is_open) == "no"
        },
    )
    out_edges = group_by(edges, lambda edge: edge[0])
    for law in set(map(citing_law_key, data.citations)):
        depth = depths.get(law)
        next_hop = (
            min(
                target
                for _, target in out_edges[law]
                if depths.get(target) == depth - 1
            )
            if depth
            else None
        )
        yield law, depth, (
            "inherited" if depth else "clear" if depth is None else "direct"
        ), next_hop


def law_influence_rank(data):
    return page_rank(law_edges(data, data.citations))


def is_law(doc):
    return has_root(parse_xml(doc.xcontent), "act", NAMESPACES["w"])


def mentions(docs, themes):
    themes_by_label = group_by(
        [theme for theme in themes if split_words(theme.theme_label)],
        lambda row: tuple(split_words(row.theme_label)),
    )
    label_lengths = set(map(len, themes_by_label))
    for doc in filter(is_law, docs):
        matches = [
            (theme.theme_id, paragraph_num)
            for paragraph_num, words in enumerate(
                map(split_words, select_texts(parse_xml(doc.xcontent), "//w:p")), 1
            )
            for length in label_lengths
            for start in range(len(words) - length + 1)
            for theme in themes_by_label.get(tuple(words[start : start + length]), [])
        ]
        for theme_id, theme_matches in group_by(
            matches, lambda match: match[0]
        ).items():
            yield doc.doc_id, theme_id, len(theme_matches), theme_matches[0][1]


def law_theme_mentions(data):
    return mentions(data.docs, data.themes)


def verdicts(data, extracted_citations, license_by_repo, degree_by_license):
    votes = Counter(
        {
            row.citation_id: (row.theme_id, normalize_text(row.is_open))
            for row in data.citations
        }.values()
    )
    obligations = Counter(
        (row.source, row.doc_id, row.theme_id)
        for row in extracted_citations
        if row.citation_rule == "obligation"
    )
    for source in ("docs", "law_texts"):
        mentions_by_doc = group_by(
            mentions(getattr(data, source), data.themes), lambda row: row[0]
        )
        for doc in filter(is_law, getattr(data, source)):
            themes = [row[1] for row in mentions_by_doc.get(doc.doc_id, [])]
            closed_themes = [
                theme for theme in themes if votes[theme, "no"] > votes[theme, "yes"]
            ]
            num_binding = sum(
                (source, doc.doc_id, theme) in obligations for theme in closed_themes
            )
            num_unresolved = obligations[source, doc.doc_id, None]
            license_key = license_by_repo.get(doc.repo_label)
            degree = degree_by_license.get(license_key)
            verdict_if_open = (
                "incoherent"
                if num_binding
                else "review" if num_unresolved else "coherent"
            )
            verdict = (
                "unknown"
                if degree is None
                else "not_open" if degree < 4 else verdict_if_open
            )
            yield source, doc.doc_id, doc.repo_label, license_key, degree, len(
                themes
            ), len(closed_themes), num_binding, num_unresolved, verdict
