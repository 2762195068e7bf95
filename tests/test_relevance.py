"""Tests for tokenization and relevance ranking."""

import math
import re
from collections import defaultdict

import pytest

from storepulse.plans import relevance
from storepulse.queries.sales import sale_search_relevance
from tests.support import to_multiset, create_df

SALE_SCHEMA = "dt STRING, create_time STRING, order_detail_id STRING, sku_name STRING"


def collect_ranked_sales(spark, names, keyword, extra_words=None):
    other_date_sale = ("e", "t", "x", names[0])
    sales = create_df(
        spark,
        SALE_SCHEMA,
        [
            other_date_sale,
            *(("d", "t", f"{n:02}", name) for n, name in enumerate(names)),
        ],
    )
    searches = create_df(spark, "search_requests", [(1, "d", keyword)])
    extra_words_df = (
        create_df(spark, "word STRING", zip(extra_words)) if extra_words else None
    )
    return (
        relevance.rank_sales_by_relevance(sales, searches, extra_words_df)
        .orderBy("relevance_rank")
        .collect()
    )


def test_tokenize_segments_unspaced_text_using_dictionary(spark):
    texts = create_df(spark, "text STRING", [("Crème红色手机壳 X-2",), (None,), ("%",)])
    tokens = relevance.tokenize(
        texts, "text", create_df(spark, "word STRING", zip(["手机", "手机壳", "耳机"]))
    )
    assert to_multiset(tokens.select("word")) == to_multiset(
        zip(["crème", "红色", "色手", "手机", "手机壳", "x", "2"])
    )


def test_scores_match_bm25_over_product_names_on_search_date(spark):
    names = [
        "red phone",
        "Red red kettle",
        "blue phone with a long cable",
        "teapot",
        "red phone",
        "phones",
        None,
    ]
    documents = {name: re.findall(r"\w+", name.lower()) for name in names if name}
    avg_doc_length = sum(map(len, documents.values())) / len(documents)

    def compute_bm25(term, tokens):
        doc_freq = sum(term in doc for doc in documents.values())
        term_freq = tokens.count(term)
        idf = math.log(1 + (len(documents) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(tokens) / avg_doc_length))
        )

    rows = collect_ranked_sales(spark, names, "PHONE red phone")
    assert [row.order_detail_id for row in rows] == ["00", "04", "01", "02"]
    expected = [
        sum(compute_bm25(term, documents[row.sku_name]) for term in ("phone", "red"))
        for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(expected)


def test_standalone_word_matches_inside_other_names(spark):
    rows = collect_ranked_sales(
        spark, ["红色 壶", "新款红色智能手机", "大红袍茶叶礼盒"], "红色"
    )
    assert [row.order_detail_id for row in rows] == ["00", "01"]


def test_extra_dictionary_word_prevents_partial_matches(spark):
    names = ["山地自行车头盔", "汽车行车记录仪"]
    assert len(collect_ranked_sales(spark, names, "自行车")) == 2
    assert [
        row.sku_name for row in collect_ranked_sales(spark, names, "自行车", ["自行车"])
    ] == names[:1]


def test_long_word_does_not_match_on_single_characters(spark):
    names = ["新型スマートフォンケース", "オーブントースター", "コーヒーメーカー"]
    assert [
        row.sku_name for row in collect_ranked_sales(spark, names, "スマートフォン")
    ] == names[:1]


def test_long_word_delimited_in_multiple_names_is_added_to_dictionary(spark):
    names = ["スマートフォン 黒", "スマートフォン 白", "ノートパソコン"]
    assert [
        row.sku_name for row in collect_ranked_sales(spark, names, "スマートフォン")
    ] == names[:2]


def test_single_character_keyword_matches_inside_name(spark):
    assert [
        row.sku_name for row in collect_ranked_sales(spark, ["电热水壶", "手机"], "壶")
    ] == ["电热水壶"]


def test_blank_keyword_returns_all_sales(spark):
    assert [
        (row.order_detail_id, row.score)
        for row in collect_ranked_sales(spark, ["a", None], " ")
    ] == [("00", 0), ("01", 0)]


def test_each_search_is_ranked_from_one_by_descending_score(spark, folder):
    rows_by_search = defaultdict(list)
    for row in sale_search_relevance(spark, folder).orderBy("relevance_rank").collect():
        rows_by_search[row.search_id].append(row)
    assert rows_by_search
    for rows in rows_by_search.values():
        assert [row.relevance_rank for row in rows] == list(
            range(1, len({row.order_detail_id for row in rows}) + 1)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
