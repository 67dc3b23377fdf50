"""Text normalization and DOM-based XML helpers for the reference implementations."""

import re
from collections import defaultdict
from functools import cache
from xml.dom import XMLNS_NAMESPACE, minidom
from xml.parsers.expat import ExpatError

NAMESPACES = {"k": "http://ns.example/xlink", "w": "http://ns.example/law"}


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def first(values):
    return next(iter(values), None)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def normalize_text(text):
    return (text or "").strip(" ").lower()


def parse_int(text):
    return int(text) if re.fullmatch(r" *[+-]?[0-9]{1,9} *", text or "") else None


def split_words(text):
    return [word.lower() for word in re.findall(r"[^\W_]+", text or "")]


def public_id(file):
    return re.sub(r"(?i)\.xml", "", file.file_name)


def split_doctype(text):
    pattern = re.compile(r"\s*<!DOCTYPE\s([^>]+)>", re.ASCII)
    return re.sub(
        r"(?a)\s+", " ", first(pattern.findall(text or "")) or ""
    ), text and pattern.sub("", text)


@cache
def parse_xml(text):
    """Parse XML into a DOM. Return None if it is malformed or has a DOCTYPE."""
    try:
        document = minidom.parseString(text or "")
    except ExpatError:
        return None
    return None if document.doctype else document


def walk(node):
    yield node
    for child in node.childNodes:
        yield from walk(child)


def elements(node):
    return [
        descendant
        for descendant in walk(node)
        if descendant.nodeType == descendant.ELEMENT_NODE
    ]


def attributes(node):
    return [
        attr
        for attr in (node.attributes or {}).values()
        if attr.namespaceURI != XMLNS_NAMESPACE
    ]


def node_text(node):
    """Return the text of an element, an attribute, or a sequence of adjacent text and CDATA nodes."""
    if node.nodeType == node.ATTRIBUTE_NODE:
        return node.value
    if isinstance(node, minidom.Text):
        return node.data + (
            node_text(node.nextSibling)
            if isinstance(node.nextSibling, minidom.Text)
            else ""
        )
    return "".join(
        descendant.data
        for descendant in walk(node)
        if isinstance(descendant, minidom.Text)
    )


def select(document, xpath, namespaces=NAMESPACES):
    """Evaluate an XPath with at most one simple predicate per step. Return None if it is invalid or unsupported."""
    step_pattern = r"""(//?)(@?)(?:(\w+):)?([\w*-]+(?:\(\))?)(?:\[(?:(\d+)|@([\w-]+)=['"](.*?)['"])\])?"""
    if not re.fullmatch(f"(?:{step_pattern})+", xpath) or set(
        re.findall(r"(\w+):", xpath)
    ) - set(namespaces):
        return None
    nodes = [document]
    document_order = [n for node in walk(document) for n in [node, *attributes(node)]]
    for axis, is_attr, prefix, name, position, attr_name, attr_value in re.findall(
        step_pattern, xpath
    ):
        matched_ids = set()
        for parent in (
            [descendant for node in nodes for descendant in walk(node)]
            if axis == "//"
            else nodes
        ):
            if name == "text()":
                text_nodes = [
                    node for node in parent.childNodes if isinstance(node, minidom.Text)
                ]
                matches = [
                    node
                    for node in text_nodes
                    if not isinstance(node.previousSibling, minidom.Text)
                ]
            else:
                matches = (
                    attributes(parent)
                    if is_attr
                    else [n for n in parent.childNodes if n.nodeType == n.ELEMENT_NODE]
                )
                qname = (namespaces[prefix] if prefix else None, name)
                matches = [
                    node
                    for node in matches
                    if name == "*" or (node.namespaceURI, node.localName) == qname
                ]
            matches = [
                node
                for node in matches
                if not attr_name or node.getAttribute(attr_name) == attr_value
            ]
            matched_ids.update(
                map(
                    id,
                    matches[int(position) - 1 : int(position)] if position else matches,
                )
            )
        nodes = [node for node in document_order if id(node) in matched_ids]
    return nodes


def select_texts(document, xpath):
    return [node_text(node) for node in select(document, xpath)]


def has_root(document, name, namespace=None):
    root = document and document.documentElement
    return bool(root) and (root.namespaceURI, root.localName) == (namespace, name)
