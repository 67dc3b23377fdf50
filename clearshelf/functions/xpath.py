"""Namespace-aware XPath 1.0 evaluation over an XML column, tolerant of malformed documents.

All simple paths (child and descendant steps, with position or attribute predicates) share a single parse
of each document. Other paths fall back to Spark's ``xpath``, which ignores namespaces and returns no text
for elements. The fallback therefore runs on a flattened copy of each well-formed document, in which
every name encodes its namespace and every element records its text span.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xpath,
    xpath_string,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from clearshelf.functions import xml_nodes
from clearshelf.functions.planning import optimizer_barrier
from clearshelf.functions.xml_nodes import (
    NAMESPACE_MARK,
    SPAN_PREFIX,
    XmlQuery,
    flat_name,
    namespace_code,
    read_documents,
)

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xml_nodes)

XML_NAMESPACE = "http://www.w3.org/XML/1998/namespace"

OUTPUT_TYPES = {
    "values": pa.list_(pa.string()),
    "count": pa.int32(),
    "parents": pa.list_(pa.int32()),
    "values_by_element": pa.list_(pa.list_(pa.string())),
    "fragments": pa.list_(
        pa.struct(
            {
                "xml": pa.string(),
                "text": pa.string(),
                "elements": pa.int32(),
                "attributes": pa.int32(),
            }
        )
    ),
    "outline": pa.list_(pa.struct({"path": pa.string(), "occurrences": pa.int64()})),
}

_FLAT_COPY = pa.struct({"markup": pa.string(), "text": pa.binary()})

# Prefix of the error codes Java reports when an expression exceeds an XPath processing limit.
_JAVA_LIMIT_ERROR = "JAXP0801"

_LANG = "@" + flat_name(XML_NAMESPACE, "lang")
_TO_LOWER = f"'{ascii_uppercase}','{ascii_lowercase}'"
# Rewrites of namespace-dependent functions for flattened documents, as a (prefix, suffix) around the argument.
_FUNCTION_REWRITES = {
    "local-name": (
        "substring-before(concat(name(",
        f"),'{NAMESPACE_MARK}'),'{NAMESPACE_MARK}'",
    ),
    "lang": (
        f"starts-with(concat(translate(ancestor-or-self::*[{_LANG}][1]/{_LANG},{_TO_LOWER}),'-'),concat(translate(",
        f",{_TO_LOWER}),'-')",
    ),
}

_NAME = r"[^\W\d][\w.\-]*+"
_QNAME = rf"(?:{_NAME}:)?{_NAME}"
_LITERAL = r"""(?:'[^']*'|"[^"]*")"""
# Paths with the same semantics in ElementTree and XPath, plus an optional final text or attribute step.
_PLAIN_PATH = re.compile(
    rf"""(?P<steps>(?: //? (?: {_QNAME} (?:\[[1-9][0-9]*\])? | \* ) (?: \[@{_QNAME} (?:={_LITERAL})? \] )* )*)
    (?: (?P<axis>//?)
        (?: (?P<text>text\(\)) | @(?P<attribute>{_QNAME}) | @\*\[local-name\(\)='(?P<local>{_NAME})'\] )
    )?""",
    re.VERBOSE,
)
_STEPS_TO_POSITION = re.compile(rf"""((?:{_LITERAL}|[^'"])+?)(?:\[([0-9]+)\]|$)""")
# Matches an operand with its trailing operator, so that "and" or "*" is not mistaken for a name test.
# The last alternatives match opening brackets, commas, and function and axis names.
_NAME_TESTS = re.compile(
    rf"""(?: {_LITERAL}
           | namespace-uri\( (?P<of>\.?) \) \s* (?P<comparison>!?=) \s* (?P<uri>{_LITERAL})
           | (?:(?P<prefix>{_NAME}):)? (?P<local>{_NAME}|\*) (?! \s*(?:\(|::) )
           | [0-9.]+ | (?P<closing>[)\]])
         ) (?P<operator> \s* (?: (?:and|or|div|mod)(?![\w.\-]) | \* ) )?
       | (?P<opening> (?:(?P<function>local-name|lang)\s*)? \( | \[ ) | , | {_NAME}""",
    re.VERBOSE,
)


class InvalidPath(ValueError):
    """The path is not valid XPath 1.0, uses an unbound prefix, or does not support the requested output."""


class PathTooLarge(RuntimeError):
    """The path may be valid, but exceeds Java's limit on operators or groups per expression."""


@dataclass(frozen=True)
class Selection:
    """An XPath expression with its namespace bindings and output type.

    All paths support ``values`` (the decoded text of each match, in document order) and ``count``.
    Simple paths also support ``values_by_element`` (attribute values grouped by element),
    ``parents`` (the index of each element's parent), ``fragments`` (each element as standalone XML)
    and ``outline`` (counts of the element and attribute paths in the matched subtrees).
    """

    path: str
    namespaces: Mapping[str, str] = field(default_factory=dict)
    output: str = "values"

    def namespace(self, prefix: str) -> str:
        """Return the namespace URI bound to a prefix."""
        if prefix == "xml":
            return XML_NAMESPACE
        if prefix not in self.namespaces:
            raise InvalidPath(f"the prefix {prefix!r} of {self.path!r} is not bound")
        return self.namespaces[prefix]


def select_xml(
    df: DataFrame, xml_col: str, selections: Mapping[str, Selection]
) -> DataFrame:
    """Add one column per selection, plus ``xml_root`` (as ``{namespace}name``) and ``xml_problem``.

    ``xml_problem`` is null if and only if the XML is well-formed, with one root, declared prefixes and no
    DOCTYPE. Otherwise the other new columns are null.
    """
    queries = {
        name: query
        for name, selection in selections.items()
        if (query := compile_simple_path(selection))
    }
    fallback_cols = {
        name: _evaluate_xpath(df.sparkSession, selection, "xml_copy")
        for name, selection in selections.items()
        if name not in queries
    }
    parsed = _make_xml_reader(queries, with_copy=bool(fallback_cols))(
        col(xml_col).cast("binary")
    )
    df = df.withColumn("_parsed", optimizer_barrier(parsed)).selectExpr(
        "* EXCEPT (_parsed)", "_parsed.*"
    )
    return (df.withColumns(fallback_cols) if fallback_cols else df).drop("xml_copy")


def is_valid_selection(spark: SparkSession, selection: Selection) -> bool:
    """Check whether ``select_xml`` accepts the selection. Raise ``PathTooLarge`` if it exceeds Java's limits."""
    try:
        if compile_simple_path(selection) is None:
            _evaluate_xpath(spark, selection, "xml_copy")
    except InvalidPath:
        return False
    return True


def _make_xml_reader(queries: Mapping[str, XmlQuery], with_copy: bool):
    fields = {
        "xml_root": pa.string(),
        "xml_problem": pa.string(),
        "xml_copy": _FLAT_COPY,
    }
    row_type = pa.struct(
        fields | {name: OUTPUT_TYPES[query.output] for name, query in queries.items()}
    )
    query_list = list(queries.values())

    @arrow_udf(from_arrow_type(row_type))
    def read_xml(texts: pa.Array) -> pa.Array:
        return pa.array(
            read_documents(texts.to_pylist(), query_list, with_copy), row_type
        )

    return read_xml


def compile_simple_path(selection: Selection) -> XmlQuery | None:
    """Compile a simple path into an ``XmlQuery``. Return None for any other path."""
    match = _PLAIN_PATH.fullmatch(selection.path)
    if not selection.path or not match:
        return None
    prefixes = re.findall(rf"({_NAME}):", re.sub(_LITERAL, "", selection.path))
    namespaces = {prefix: selection.namespace(prefix) for prefix in prefixes}
    node = match["text"]
    if match["local"]:
        node = "{*}" + match["local"]
    elif match["attribute"]:
        prefix, _, local = match["attribute"].rpartition(":")
        node = f"{{{namespaces[prefix]}}}{local}" if prefix else local
    if node and selection.output in ("fragments", "outline"):
        raise InvalidPath(
            f"{selection.output} needs a path to elements, not {selection.path!r}"
        )
    steps = [
        (f".{path}", int(position or 0))
        for path, position in _STEPS_TO_POSITION.findall(match["steps"])
    ]
    return XmlQuery(steps, namespaces, match["axis"] == "//", node, selection.output)


def _evaluate_xpath(
    spark: SparkSession, selection: Selection, flattened_col: str
) -> Column:
    """Evaluate any path with Spark's XPath functions. A number, string or boolean counts as a single match."""
    if selection.output not in ("values", "count"):
        raise InvalidPath(
            f"{selection.output} needs a plain path, not {selection.path!r}"
        )
    path = _flatten_path_names(selection)
    markup = col(flattened_col)["markup"]
    sample_xml = lit("<a/>")
    # An invalid condition fails only when evaluated, so also validate each one separately.
    test_paths = [path, *(f"/*[{condition}]" for condition in _split_conditions(path))]
    if not _can_evaluate(
        spark,
        selection,
        *[xpath_string(sample_xml, lit(test_path)) for test_path in test_paths],
    ):
        raise InvalidPath(f"{selection.path!r} is not an XPath 1.0 expression")
    if not _can_evaluate(spark, selection, xpath(sample_xml, lit(path))):
        matches = when(isnotnull(markup), array(xpath_string(markup, lit(path))))
    elif selection.output == "count":
        matches = xpath(markup, lit(path))
    else:
        spans = xpath(markup, lit(f"({path})/namespace::{SPAN_PREFIX}"))
        matches = _with_element_texts(
            xpath(markup, lit(path)), spans, col(flattened_col)["text"]
        )
    return array_size(matches) if selection.output == "count" else matches


def _with_element_texts(matches: Column, spans: Column, text: Column) -> Column:
    """Replace the nulls that Spark returns for element matches with the text of each element's span."""

    def extract_span_text(span: Column) -> Column:
        start, length = (split(span, " ")[i].cast("int") for i in (0, 1))
        return substring(text, start, length).cast("string")

    def fill_nulls(values: Column) -> Column:
        indexed = transform(
            values, lambda value, index: struct(index.alias("at"), value.alias("value"))
        )
        null_matches = F.filter(indexed, lambda match: match["value"].isNull())
        filled = zip_with(
            null_matches,
            spans,
            lambda match, span: match.withField("value", extract_span_text(span)),
        )
        merged = sort_array(
            concat(filled, F.filter(indexed, lambda match: match["value"].isNotNull()))
        )
        return when(exists(values, isnull), merged["value"]).otherwise(values)

    # Bind the matches to a lambda argument so they are evaluated only once.
    return transform(array(matches), fill_nulls)[0]


def _can_evaluate(
    spark: SparkSession, selection: Selection, *constant_exprs: Column
) -> bool:
    try:
        spark.sql("VALUES (0)").select(*constant_exprs).first()
    except (PySparkException, Py4JJavaError) as error:
        if _JAVA_LIMIT_ERROR in str(error):
            hint = "split it, or raise the Java properties jdk.xml.xpathExprOpLimit and jdk.xml.xpathExprGrpLimit"
            raise PathTooLarge(f"{selection.path!r} is too large; {hint}") from error
        return False
    return True


def _split_conditions(path: str) -> Iterator[str]:
    """Yield the predicates and function arguments of a path, split on "and" and "or"."""
    starts = [0]
    for token in _NAME_TESTS.finditer(path):
        if (
            token["closing"]
            and len(starts) > 1
            and (condition := path[starts.pop() : token.start()].strip())
        ):
            yield condition
        if token["opening"]:
            starts.append(token.end())
        elif token[0] == "," or (token["operator"] or "").strip() in ("and", "or"):
            yield path[
                starts[-1] : (
                    token.start("operator") if token["operator"] else token.start()
                )
            ]
            starts[-1] = token.end()
    if starts[0]:
        yield path[starts[0] :]


def _flatten_path_names(selection: Selection) -> str:
    """Rewrite a path for flattened documents. Name tests map one-to-one to stay within Java's limits."""
    if not selection.path.strip() or "$" in re.sub(_LITERAL, "", selection.path):
        raise InvalidPath(f"{selection.path!r} is empty or uses a variable")
    suffix_stack = []

    def rewrite_token(token: re.Match) -> str:
        local = token["local"]
        if token["opening"]:
            opening, suffix = _FUNCTION_REWRITES.get(token["function"], (token[0], ""))
            suffix_stack.append(suffix)
            return opening
        if token["closing"] and suffix_stack:
            replacement = suffix_stack.pop() + token["closing"]
        elif token["uri"]:
            replacement = _namespace_predicate(
                token["of"], token["comparison"], token["uri"][1:-1]
            )
        elif token["prefix"] and local == "*":
            replacement = f"*[{_namespace_predicate('', '=', selection.namespace(token['prefix']))}]"
        elif token["prefix"]:
            replacement = flat_name(selection.namespace(token["prefix"]), local)
        else:
            return token[0]
        return replacement + (token["operator"] or "")

    return _NAME_TESTS.sub(rewrite_token, selection.path)


def _namespace_predicate(node: str, comparison: str, namespace: str) -> str:
    return f"substring-after(name({node}),'{NAMESPACE_MARK}'){comparison}'{namespace_code(namespace)}'"
