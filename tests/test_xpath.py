"""Tests for XPath evaluation on XML columns. The malformed and malicious documents are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clearshelf.functions import xpath
from clearshelf.functions.modes import mode_code
from clearshelf.functions.xml_nodes import read_documents
from clearshelf.functions.xpath import (
    InvalidPath,
    PathTooLarge,
    Selection,
    is_valid_selection,
    select_xml,
)
from clearshelf.jobs import JOBS
from tests import awkward
from tests.brute_force import basics
from tests.brute_force.metadata import summarize_element
from tests.support import assert_same_rows, write_tables

NAMESPACE_BINDINGS = {"p": "urn:one", "q": "urn:two"}
DOCUMENT = """<r xmlns:x="urn:one" xmlns:p="urn:two" xml:lang="en">
<a id="1" x:id="2" p:id="3">A<![CDATA[<1>]]>&amp;<!-- note -->B</a><x:a>C</x:a><a id="4">D<div>E</div></a>
<a xmlns="urn:two">F</a><or>6</or></r>"""

GENERAL_PATHS = {
    "//a[last()]/text()": ["D"],
    "(//a)[1]/text()": ["A<1>&", "B"],
    "r/a/@id": ["1", "4"],
    "//q:a/text() | //p:a/text()": ["C", "F"],
    "//a[@p:id = 2 and not(div)]/@q:id": ["3"],
    "//a[div or @none]/@id": ["4"],
    "/r[or div 2 * 2 = 6]/or/text()": ["6"],
    "//div/parent::a/attribute::id": ["4"],
    "//a[contains(., 'a or b') or starts-with(., \"D\")]/@id": ["4"],
    "/*/p:*/text()": ["C"],
    "//*[local-name()='a'][namespace-uri()='urn:two']/text()": ["F"],
    "/*/a[1]/@*[namespace-uri() = '']": ["1"],
    "/r[@xml:lang != 'fr']/@xml:lang": ["en"],
    "//a[lang('en')]/@id": ["1", "4"],
    "//a[lang('EN') and not(lang('e'))][2]/@id": ["4"],
    "//a[2][@id='4']/div[1]": ["E"],
    "(/r/@lang)": [],
    "//a[last()]": ["DE"],
    "//a | //div | //p:a/text() | //a/@id": ["A<1>&B", "1", "C", "DE", "4", "E"],
    "//*[local-name(*[1]) = 'a' and local-name(.) = 'r']/or": ["6"],
    " | ".join(["/r/no/such/long/path/text()"] * 4 + ["/r/a/div/text()"]): ["E"],
    "count(//a)": ["2"],
    "normalize-space(/r/a[2])": ["DE"],
}


def create_xml_df(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "xml string").coalesce(1)


def test_general_xpath_expressions_respect_namespaces(spark):
    selections = {
        f"path{i}": Selection(path, NAMESPACE_BINDINGS)
        for i, path in enumerate(GENERAL_PATHS)
    }
    valid_row, malformed_row = (
        select_xml(create_xml_df(spark, DOCUMENT, "<r>"), "xml", selections)
        .select(*selections)
        .collect()
    )
    assert dict(zip(GENERAL_PATHS, valid_row)) == GENERAL_PATHS
    assert set(malformed_row) == {None}


def test_simple_paths_match_spark_builtin_xpath(spark, odd):
    paths = [
        "//license/text()",
        "//license//text()",
        "//permissions//@k:href",
        "//issn[2]/text()",
        "//w:p//text()",
    ]
    simple_selections = {
        f"plain{i}": Selection(path, basics.NAMESPACES) for i, path in enumerate(paths)
    }
    general_selections = {
        f"general{i}": Selection(f"({path})", basics.NAMESPACES)
        for i, path in enumerate(paths)
    }
    result_df = select_xml(
        create_xml_df(spark, *[doc.xcontent for doc in odd.docs]),
        "xml",
        simple_selections | general_selections,
    )
    assert_same_rows(
        result_df.select("xml", *simple_selections),
        result_df.select("xml", *general_selections),
    )


@pytest.mark.parametrize(
    "path",
    [
        "",
        "//",
        "//a[",
        "//a)",
        "//z:a",
        "//a[@z:id]",
        "//a/@z:id",
        "nothing(1)",
        "//a[$x]",
    ]
    + ["//div[count('x')>0]/text()", "//div[@id and sum(1) > 0]", "/r and name(2)"],
)
def test_invalid_paths_are_rejected_before_reading_documents(spark, path):
    assert not is_valid_selection(spark, Selection(path, NAMESPACE_BINDINGS))
    with pytest.raises(InvalidPath):
        select_xml(
            create_xml_df(spark, DOCUMENT),
            "xml",
            {"found": Selection(path, NAMESPACE_BINDINGS)},
        )


def test_path_exceeding_java_limits_raises_path_too_large(spark):
    with pytest.raises(PathTooLarge):
        is_valid_selection(spark, Selection(" | ".join(["/a/b/c/text()"] * 60)))


def test_extract_metadata_handles_many_rules_per_key_and_skips_invalid_rule(
    spark, tmp_path
):
    rules = [
        (i, "1", "k", "0", f"/a/b{i}/text()", f"{{1,{i + 2}}}") for i in range(1_000)
    ]
    rules.append((1_000, "1", "faulty", "0", "//b999[count('x')>0]/text()"))
    docs = [(1, "r", 1, "a", "<a><b5>old</b5><b999>new</b999></a>")]
    data = write_tables(
        tmp_path,
        dtds=[(dtd_id,) for dtd_id in range(1_002)],
        xpath_rules=rules,
        docs=docs,
    )
    assert_same_rows(JOBS["extract_metadata"](spark, data.folder), [(1, 1, "k", "new")])


def test_positional_predicate_handles_many_siblings():
    text = "<l>" + "".join(f"<ref>{i}</ref>" for i in range(300_000)) + "</l>"
    assert read_documents(
        [text.encode()], [xpath.compile_simple_path(Selection("//l/ref[2]"))], False
    )[0][-1] == ["1"]


def build_element_strategy(content):
    names = st.sampled_from(["a", "b", "k:a"])
    attributes = st.sampled_from(["", ' c="1"', ' c="2" k:c=""'])
    return st.builds(
        "<{0}{1}>{2}</{0}>".format,
        names,
        attributes,
        st.lists(content, max_size=4).map("".join),
    )


XML_TREES = st.recursive(
    st.sampled_from(["x", "y&lt;", "<![CDATA[z]]>", "<!--c-->", "<?p i?>"]),
    build_element_strategy,
    max_leaves=25,
)
NODE_TESTS = ["a", "b", "*", "k:a", "a[2]", "b[1]", "*[@c='1']"]
PATH_STEPS = st.sampled_from(
    [axis + node_test for axis in ("/", "//") for node_test in NODE_TESTS]
)
PATH_SUFFIXES = st.sampled_from(["", "/text()", "//text()", "/@c", "//@k:c"])


@settings(max_examples=500, deadline=None, database=None)
@given(
    build_element_strategy(XML_TREES),
    st.lists(PATH_STEPS, min_size=1, max_size=3).map("".join),
    PATH_SUFFIXES,
)
def test_simple_paths_return_each_node_once_in_document_order(tree, steps, end):
    text = f'<a xmlns:k="{awkward.XLINK_NS}">{tree}{tree}</a>'
    [row] = read_documents(
        [text.encode()],
        [xpath.compile_simple_path(Selection(steps + end, basics.NAMESPACES))],
        False,
    )
    assert row[-1] == basics.select_texts(basics.parse_xml(text), steps + end)


@pytest.mark.parametrize(
    "selections", [{}, {"text": Selection("/a")}, {"text": Selection("(/a/text())")}]
)
def test_entities_are_not_fetched_or_expanded(spark, tmp_path, selections):
    (tmp_path / "outside.txt").write_text("outside")
    xxe_payload = (
        f'<!DOCTYPE a [<!ENTITY e SYSTEM "file://{tmp_path}/outside.txt">]><a>&e;</a>'
    )
    texts = [
        xxe_payload,
        '<!DOCTYPE a [<!ENTITY e "x">]><a>&e;</a>',
        "<a><![CDATA[<!DOCTYPE a>]]></a>",
    ]
    rows = select_xml(create_xml_df(spark, *texts), "xml", selections).collect()
    assert [row.xml_root for row in rows] == [None, None, "a"]
    assert "DOCTYPE" in rows[0].xml_problem


def test_large_deeply_nested_documents_are_not_truncated(spark):
    nested_xml = "<a>" + "<b>" * 5_000 + "x" * 1_000_000 + "y" + "</b>" * 5_000 + "</a>"
    [fragment] = (
        select_xml(
            create_xml_df(spark, nested_xml),
            "xml",
            {"found": Selection("/a", output="fragments")},
        )
        .first()
        .found
    )
    assert (fragment.xml, len(fragment.text), fragment.elements) == (
        nested_xml,
        1_000_001,
        5_001,
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("xpath_fragment", ["fragment", "fragment_text", "elements", "attributes"]),
        ("research_abstracts", ["abstract_xml", "abstract_text", "elements"]),
        ("missing_license_audit", ["license_xml", "license_text"]),
    ],
)
def test_fragments_round_trip_as_standalone_xml(spark, odd, job, columns):
    for fragment_xml, *summary in (
        JOBS[job](spark, odd.folder).select(columns).collect()
    ):
        assert (
            summary
            == list(
                summarize_element(
                    fragment_xml and basics.parse_xml(fragment_xml).documentElement
                )
            )[: len(summary)]
        )


def test_mode_names_map_to_codes():
    names = [
        "",
        "first",
        "Coalesce",
        " first coalesce ",
        "json",
        "first json",
        "json coalesce",
        "first json coalesce",
    ]
    assert [mode_code(name) for name in names] == [0, 0, 1, 1, 2, 2, 3, 3]
    assert [
        mode_code(f"all{suffix}")
        for suffix in ("", " coalesce", " JSON", " json coalesce")
    ] == [4, 5, 6, 7]
    assert [mode_code(name) for name in ("last", "json all", "all  json", "all\n")] == [
        0,
        0,
        0,
        0,
    ]


def test_session_config_overrides_xlink_namespace(spark, tmp_path):
    standard_ns = "http://www.w3.org/1999/xlink"
    text = awkward.article(awkward.make_permissions_xml("by/4.0"))
    docs = [
        (1, "r", 1, "a", text),
        (2, "r", 1, "b", text.replace(awkward.XLINK_NS, standard_ns)),
    ]
    data = write_tables(tmp_path, docs=docs)
    spark.conf.set("spark.clearshelf.namespace.xlink", standard_ns)
    try:
        result_df = JOBS["xpath_namespaced"](spark, data.folder)
    finally:
        spark.conf.unset("spark.clearshelf.namespace.xlink")
    assert_same_rows(result_df, [(1, [], 1, None), (2, ["by/4.0"], 0, None)])
