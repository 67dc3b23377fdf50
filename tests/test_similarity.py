import random
from collections import Counter
from itertools import combinations

import pytest

from clearshelf.jobs import JOBS
from clearshelf.operators import similarity
from tests.awkward import article, make_permissions_xml
from tests.brute_force.basics import first, group_by, select_texts, split_words
from tests.brute_force.licensing import articles
from tests.support import assert_same_rows, write_tables


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_frequent_pair_counts_match_brute_force(spark, min_shared):
    rng = random.Random(min_shared)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 3, 5, 30])))
        for _ in range(25)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items_df = spark.createDataFrame(
        [(i, item) for i, basket in enumerate(baskets) for item in basket * 2]
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    ]
    assert_same_rows(
        similarity.find_frequent_pairs(basket_items_df, min_shared), expected
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    basket_items_df = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id"
    )
    assert_same_rows(
        similarity.find_frequent_pairs(basket_items_df, 3),
        [(a, a + 1, 3, 3, 3) for a in range(0, 100_000, 2)],
    )


@pytest.mark.parametrize(("threshold", "long_set"), [(0.3, 256), (0.7, 256), (0.5, 6)])
def test_nearest_sets_returns_highest_jaccard_match(spark, threshold, long_set):
    rng = random.Random(6)
    sets = [
        {f"w{int(40 * rng.random() ** 3)}" for _ in range(rng.randint(1, 14))}
        for _ in range(300)
    ]
    sets += [set("abcdefg"), set("abcdefghij")]
    rows = [(i, i % 2 == 0, sorted(tokens)) for i, tokens in enumerate(sets)]
    sets_df = spark.createDataFrame(
        rows, "set_id bigint, is_candidate boolean, tokens array<string>"
    )
    matches = similarity.find_nearest_sets(sets_df, threshold, long_set).collect()
    best_scores = {
        i: max(jaccard(sets[i], candidate) for candidate in sets[::2])
        for i in range(1, len(sets), 2)
    }
    assert {row.set_id: row.similarity for row in matches} == {
        i: score for i, score in best_scores.items() if score >= threshold
    }
    assert all(
        row.match_id % 2 == 0 and row.similarity == jaccard(sets[row[0]], sets[row[1]])
        for row in matches
    )


def test_unlinked_notices_match_most_similar_linked_notice(spark, data):
    notice_tokens = {
        row.doc_id: set(
            split_words(first(select_texts(row.xml, "//permissions/license")))
        )
        for row in articles(data)
    }
    links = {
        row.doc_id: row.links[0]
        for row in articles(data)
        if row.links and notice_tokens[row.doc_id]
    }
    matches = JOBS["license_notice_match"](spark, data.folder).collect()
    assert sorted(row.doc_id for row in matches) == sorted(
        doc_id
        for doc_id in notice_tokens
        if notice_tokens[doc_id] and doc_id not in links
    )
    for doc_id, match_id, link, score in matches:
        best_score = max(
            jaccard(notice_tokens[doc_id], notice_tokens[candidate_id])
            for candidate_id in links
        )
        if best_score < 0.7:
            assert (match_id, link, score) == (None, None, None)
        else:
            assert link == links[match_id] and score == best_score == jaccard(
                notice_tokens[doc_id], notice_tokens[match_id]
            )


def test_templates_ignore_years_holders_and_urls_but_preserve_terms(spark, tmp_path):
    notices = [
        (None, "You may sell copies. © 2001 North Press."),
        (
            None,
            "You  may SELL copies. Copyright 2019-2020, South &amp; Sons Terms: http://c.example/licenses/by/2.0/",
        ),
        (None, "You may not sell copies. © 2001 North Press."),
        (None, "You may sell copies. © 2001 North Press. No changes."),
        (None, "Ask Own House before 2030."),
        (None, " ... "),
        ("by/4.0", "You may sell copies."),
    ]
    journal_xml = "<publisher><publisher-name>Own House</publisher-name></publisher>"
    docs = [
        (i, "r", 1, str(i), article(make_permissions_xml(*notice), journal_xml))
        for i, notice in enumerate(notices)
    ]
    clusters_df = JOBS["license_notice_clusters"](
        spark, write_tables(tmp_path, docs=docs).folder
    )
    assert_same_rows(
        clusters_df.select(
            "doc_id",
            "template",
            "template_articles",
            "example_doc_id",
            "suggested_label",
            "mentioned_key",
        ),
        [
            (0, "you may sell copies", 2, 0, "by", None),
            (1, "you may sell copies", 2, 0, "by", "by/2.0"),
            (2, "you may not sell copies", 1, 2, None, None),
            (3, "you may sell copies no changes", 1, 3, None, None),
            (4, "ask <publisher> before <year>", 1, 4, None, None),
        ],
    )


def test_templates_cover_and_deduplicate_unlinked_notices(spark, sample):
    notices = {
        row.doc_id: first(select_texts(row.xml, "//permissions/license"))
        for row in articles(sample)
        if not row.links
    }
    rows = JOBS["license_notice_clusters"](spark, sample.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id for doc_id, text in notices.items() if split_words(text)
    )
    rows_by_template = group_by(rows, lambda row: row.template_id)
    assert all(
        row.template_articles == len(rows_by_template[row.template_id]) for row in rows
    )
    assert len(rows_by_template) < len(set(notices.values())) / 2
