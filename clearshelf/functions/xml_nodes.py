"""Parse each XML document once and extract the requested nodes. This is the only XML parsing done in Python.

Spark's built-in ``xpath`` is unsuitable here: it fails the job on malformed XML, ignores
namespaces, cannot return markup and reparses the document for every path.
"""

import copy
import sys
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

# Used in flattened documents: the separator between a local name and its namespace hash, and the prefix whose
# declaration stores an element's text span. Unlike attributes or children, declarations don't match ordinary paths.
NAMESPACE_MARK = ".in-namespace."
SPAN_PREFIX = "span"


class XmlQuery(NamedTuple):
    """A compiled query, or probe, to evaluate against each document.

    ``steps`` selects elements. Each step pairs an ``ElementTree.findall`` path with the required 1-based
    position among matching siblings, or 0 for any position. ``node`` is None for the elements themselves,
    ``text()`` for their text nodes, or an attribute name, where ``{*}name`` matches any or
    no namespace. With ``deep``, the text and attributes of descendants are included too.
    """

    steps: list[tuple[str, int]]
    namespaces: dict[str, str]
    deep: bool
    node: str | None
    output: str


def read_documents(
    texts: list[bytes | None], probes: list[XmlQuery], with_copy: bool
) -> list[tuple]:
    """Parse each document into a row: root tag, parse error, optional flattened copy and one value per query."""
    rows, null_fields = [], [None] * (1 + len(probes))
    for text in texts:
        try:
            rows.append(
                _read(text, probes, with_copy)
                if text
                else (None, "no text", *null_fields)
            )
        except (ElementTree.ParseError, expat.ExpatError) as error:
            rows.append((None, str(error), *null_fields))
    return rows


def namespace_code(namespace: str) -> str:
    """Hash a namespace URI for use in flattened names. An empty namespace stays empty."""
    return namespace and blake2b(namespace.encode(), digest_size=12).hexdigest()


def flat_name(namespace: str, local: str) -> str:
    """Encode the namespace in the name so that namespace-unaware parsers can distinguish it."""
    return f"{local}{NAMESPACE_MARK}{namespace_code(namespace)}" if namespace else local


def _read(text: bytes, probes: list[XmlQuery], with_copy: bool) -> tuple:
    if not probes and not with_copy:
        return _parse_root_tag(text), None, None
    if b"<!DOCTYPE" in text:
        _parse_root_tag(text)
    builder = ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
    root = ElementTree.XML(
        text, ElementTree.XMLParser(target=builder, encoding="utf-8")
    )
    # Wrap the root in a synthetic document node, where absolute paths start.
    document = Element(None)
    document.append(root)
    values = [_evaluate_query(document, probe) for probe in probes]
    return root.tag, None, _flatten_document(root) if with_copy else None, *values


def _parse_root_tag(text: bytes) -> str:
    """Return the root tag without building a tree. Reject a DOCTYPE before it can define or fetch entities."""
    parser = expat.ParserCreate("utf-8", "}")
    tags = []

    def record_root_tag(name: str, _attributes: dict) -> None:
        tags.append("{" + name if "}" in name else name)
        parser.StartElementHandler = None

    def reject_doctype(*_declaration) -> None:
        raise expat.ExpatError("a DOCTYPE is left in the text")

    parser.StartElementHandler, parser.StartDoctypeDeclHandler = (
        record_root_tag,
        reject_doctype,
    )
    parser.Parse(text, True)
    return tags[0]


def _evaluate_query(document: Element, probe: XmlQuery) -> object:
    elements = _find(document, probe)
    return (
        _parent_indices(document, elements)
        if probe.output == "parents"
        else _OUTPUTS[probe.output](elements, probe)
    )


def _find(document: Element, probe: XmlQuery) -> list[Element]:
    """Return the elements matching the query, deduplicated and in document order."""
    matches = [document]
    for path, position in probe.steps:
        matches = [
            match
            for element in matches
            for match in element.findall(path, probe.namespaces)
        ]
        if position and matches:
            is_match, parents = set(matches).__contains__, filter(len, document.iter())
            matches = [
                nth
                for parent in parents
                for nth in islice(filter(is_match, parent), position - 1, position)
            ]
    if probe.deep:
        matches = [descendant for element in matches for descendant in element.iter()]
    if len(matches) > 1:
        matches = filter(set(matches).__contains__, document.iter())
    return [element for element in matches if isinstance(element.tag, str)]


def _text_nodes(root: Element) -> Iterator[tuple[Element, str]]:
    """Yield ``(parent, text)`` for every text node under ``root``, in document order."""
    stack: list[tuple[Element, str | None]] = [(root, None)]
    while stack:
        element, tail = stack.pop()
        if tail:
            yield element, tail
        elif isinstance(element.tag, str):
            if element.text:
                yield element, element.text
            for child in reversed(element):
                stack += (
                    [(element, child.tail), (child, None)]
                    if child.tail
                    else [(child, None)]
                )


def _text(element: Element) -> str:
    return (
        "".join(text for _, text in _text_nodes(element))
        if len(element)
        else element.text or ""
    )


def _attribute_values(element: Element, name: str) -> list[str]:
    if name.startswith("{*}"):
        return [
            value
            for key, value in element.items()
            if _local_name(key) == _local_name(name)
        ]
    return [element.get(name)] if name in element.attrib else []


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _extract_values(elements: list[Element], probe: XmlQuery) -> list[str]:
    if probe.node is None:
        return [_text(element) for element in elements]
    if probe.node != "text()":
        return [
            value
            for element in elements
            for value in _attribute_values(element, probe.node)
        ]
    if not any(map(len, elements)):
        return [element.text for element in elements if element.text]
    parents, visited, texts = set(elements), set(), []
    for element in elements:
        if element not in visited:
            visited.update(element.iter())
            texts += [
                text for parent, text in _text_nodes(element) if parent in parents
            ]
    return texts


def _count_matches(elements: list[Element], probe: XmlQuery) -> int:
    return len(elements if probe.node is None else _extract_values(elements, probe))


def _extract_values_by_element(
    elements: list[Element], probe: XmlQuery
) -> list[list[str]]:
    return [_extract_values([element], probe) for element in elements]


def _parent_indices(document: Element, elements: list[Element]) -> list[int]:
    parent_index = (
        {child: i for i, parent in enumerate(document.iter()) for child in parent}
        if elements
        else {}
    )
    return [parent_index[element] for element in elements]


def _extract_fragments(
    elements: list[Element], _probe: XmlQuery
) -> list[tuple[str, str, int, int]]:
    return [
        (
            _serialize_element(root),
            _text(root),
            sum(isinstance(node.tag, str) for node in root.iter()),
            len(root.attrib),
        )
        for root in elements
    ]


def _count_paths(elements: list[Element], _probe: XmlQuery) -> list[tuple[str, int]]:
    paths = []
    stack = [("", element) for element in elements]
    while stack:
        parent_path, element = stack.pop()
        if isinstance(element.tag, str):
            path = f"{parent_path}/{_local_name(element.tag)}"
            paths += [
                path,
                *[f"{path}/@{_local_name(name)}" for name in element.keys()],
            ]
            stack += [(path, child) for child in element]
    return list(Counter(paths).items())


def _serialize_element(element: Element) -> str:
    fragment = copy.copy(element)
    fragment.tail = None
    # Serialisation recurses once per level, and the element count is an upper bound on the depth.
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + len(list(fragment.iter())))
    try:
        # Escape carriage returns, which would otherwise be parsed back as line feeds.
        return ElementTree.tostring(fragment, encoding="unicode").replace("\r", "&#13;")
    finally:
        sys.setrecursionlimit(original_limit)


def _flatten_document(root: Element) -> tuple[str, bytes]:
    """Return the XML with names flattened and CDATA merged into text, plus its UTF-8 text. Mutates the tree."""

    def flatten_qname(name: str) -> str:
        namespace, _, local = name.rpartition("}")
        return flat_name(namespace[1:], local)

    text = bytearray()
    stack: list[tuple[Element, int | None]] = [(root, None)]
    while stack:
        element, start = stack.pop()
        if isinstance(element.tag, str) and start is None:
            stack += [
                (element, len(text)),
                *[(child, None) for child in reversed(element)],
            ]
            text += (element.text or "").encode()
            continue
        if start is not None:
            element.tag = flatten_qname(element.tag)
            element.attrib = {
                flatten_qname(name): value for name, value in element.items()
            }
            element.set(f"xmlns:{SPAN_PREFIX}", f"{start + 1} {len(text) - start}")
        text += (element.tail or "").encode()
    return _serialize_element(root), bytes(text)


_OUTPUTS = {
    "values": _extract_values,
    "count": _count_matches,
    "values_by_element": _extract_values_by_element,
    "fragments": _extract_fragments,
    "outline": _count_paths,
}
