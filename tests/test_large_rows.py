"""Tests on very large synthetic rows, which would hang if processing were quadratic in row size."""

from clearshelf.jobs import JOBS
from tests import awkward
from tests.awkward import article, make_law_xml, make_permissions_xml
from tests.support import assert_same_rows, write_tables


def repeat_template(template: str, count: int, start: int = 0) -> str:
    return "".join(template.format(i) for i in range(start, start + count))


def test_finds_long_label_at_end_of_long_paragraph(spark, tmp_path):
    themes = [
        (1, repeat_template("w{} ", 2_000, start=198_000)),
        (2, repeat_template("w{} ", 2_000) + "other"),
    ]
    data = write_tables(
        tmp_path,
        docs=[(1, "r", 4, "a", make_law_xml(repeat_template("w{} ", 200_000)))],
        themes=themes,
    )
    assert_same_rows(JOBS["law_theme_mentions"](spark, data.folder), [(1, 1, 1, 1)])


def test_compares_long_notices_without_truncation(spark, tmp_path):
    notices = [
        (None, repeat_template("w{} ", 30_000)),
        ("by/4.0", repeat_template("w{} ", 40_000)),
    ]
    docs = [
        (doc_id, "r", 1, str(doc_id), article(make_permissions_xml(*notice)))
        for doc_id, notice in enumerate(notices)
    ]
    matches_df = JOBS["license_notice_match"](
        spark, write_tables(tmp_path, docs=docs).folder
    )
    assert_same_rows(matches_df, [(0, 1, "by/4.0", 0.75)])


def test_handles_article_with_many_issns_and_references(spark, tmp_path):
    issns_xml = repeat_template("<issn>i{}</issn>", 30_000) + "<issn>1111-111X</issn>"
    references_xml = repeat_template(
        '<ref><pub-id pub-id-type="doi">{}</pub-id></ref>', 30_000
    )
    data = write_tables(
        tmp_path,
        **awkward.make_registries(),
        docs=[(1, "r", 1, "a", article("", issns_xml, references_xml))],
    )
    assert_same_rows(
        JOBS["reference_openness"](spark, data.folder),
        [(1, 30_000, 0, 0, 30_000, None)],
    )


def test_handles_unclosed_doctypes_and_long_whitespace(spark, tmp_path):
    body = "<a/>" + " " * 1_000_000 + "<!DOCTYPE " * 100_000
    data = write_tables(
        tmp_path, xml_files=[(1, "sci", "r", "a.xml", f"<!DOCTYPE a>{body}")]
    )
    assert_same_rows(JOBS["doctype_split"](spark, data.folder), [(1, "a", 1, body)])
