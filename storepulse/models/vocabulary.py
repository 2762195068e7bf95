"""Discover words missing from the search dictionary in product titles written without spaces.

A candidate is a span between two known words, or between a known word and the start or end of the text.
It is accepted if its left and right neighbours both vary (accessor variety) and it is not a compound of two words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    least,
    lit,
    regexp_extract_all,
    sort_array,
)

from storepulse.plans.relevance import find_dictionary_matches
from storepulse.session import ScratchStore, materialize

# Runs of kana and ideographs that are long enough to contain a word.
CJK_RUN_PATTERN = r"[぀-鿿]{2,}"
MIN_TITLES = 5
MIN_NEIGHBOURS = 2
# An out-of-vocabulary word may contain a known word, so a span may end at either of the next two boundaries.
ENDINGS = 2


def _extract_candidate_words(runs: DataFrame, known_words: DataFrame) -> DataFrame:
    """Return each out-of-vocabulary ``word`` found between boundaries.

    ``neighbours`` is the smaller of its distinct left and right neighbour counts.
    """
    runs = runs.select("run").distinct()
    run_bounds = runs.selectExpr("run", "length(run) AS start", "0 AS stop")
    boundaries = (
        find_dictionary_matches(runs, known_words)
        .drop("word")
        .unionByName(run_bounds)
        .groupBy("run")
        .agg(
            collect_set("stop").alias("beginnings"),
            sort_array(collect_set("start")).alias("endings"),
        )
    )
    spans = boundaries.withColumn("start", explode("beginnings")).withColumn(
        "stop",
        explode(
            F.slice(
                F.filter("endings", lambda offset: offset >= col("start") + 2),
                1,
                ENDINGS,
            )
        ),
    )
    # The start or end of a run counts as a neighbour unique to that run.
    contexts = spans.selectExpr(
        "substring(run, start + 1, stop - start) AS word",
        "IF(start = 0, run, substring(run, start, 1)) AS before",
        "IF(stop = length(run), run, substring(run, stop + 1, 1)) AS after",
    )
    neighbour_count = least(count_distinct("before"), count_distinct("after")).alias(
        "neighbours"
    )
    return (
        contexts.groupBy("word")
        .agg(neighbour_count)
        .join(known_words, "word", "left_anti")
    )


def _filter_frequent_words(words: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the ``words`` that occur in at least ``MIN_TITLES`` titles, with their exact ``title_count``."""
    counts = (
        find_dictionary_matches(runs, words)
        .groupBy("word")
        .agg(count_distinct("title_id").alias("title_count"))
    )
    return counts.filter(col("title_count") >= MIN_TITLES).join(words, "word")


def _find_compound_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    split_points = words.selectExpr(
        "word", "explode(sequence(1, length(word) - 1)) AS cut"
    )
    splits = split_points.selectExpr(
        "word", "left(word, cut) AS head", "substring(word, cut + 1) AS tail"
    )
    return splits.join(vocabulary.toDF("head"), "head", "left_semi").join(
        vocabulary.toDF("tail"), "tail", "left_semi"
    )


def discover_words(
    titles: DataFrame, dictionary: DataFrame, held_out: Column, folder: str
) -> DataFrame:
    """Propose new words of any length, as ``word``, ``title_count`` and a ``score`` from 0 to 1.

    Writes to ``folder`` the dictionary ``extension``, one word per line as the relevance search expects,
    and ``quality`` metrics evaluated on the ``held_out`` dictionary entries.
    """
    entries = dictionary.filter(col("word").rlike(rf"\A{CJK_RUN_PATTERN}\z"))
    with ScratchStore() as scratch:
        known_words = scratch.keep(entries.filter(~held_out).select("word").distinct())
        runs = titles.select(
            "title_id",
            explode(regexp_extract_all("title", lit(CJK_RUN_PATTERN), 0)).alias("run"),
        )
        candidates = scratch.keep(
            _extract_candidate_words(runs, known_words).filter(
                col("neighbours") >= MIN_NEIGHBOURS
            )
        )
        frequent = scratch.keep(_filter_frequent_words(candidates, runs))
        non_compounds = frequent.join(
            _find_compound_words(frequent, known_words.union(frequent.select("word"))),
            "word",
            "left_anti",
        )
        proposals = materialize(
            non_compounds.selectExpr(
                "word", "title_count", "1 - 1 / neighbours AS score"
            )
        )
        proposals.select("word").write.text(f"{folder}/extension")

        holdout_words = _filter_frequent_words(
            entries.select("word").subtract(known_words), runs
        ).select("word", lit(True).alias("hidden"))
        proposals.join(holdout_words, "word", "full").selectExpr(
            "count(hidden) AS hidden_words",
            "count(score) AS proposals",
            "try_divide(count_if(hidden AND score IS NOT NULL), count(hidden)) AS share_found",
            "try_divide(count_if(hidden AND score IS NOT NULL), count(score)) AS share_of_proposals",
        ).write.json(f"{folder}/quality")
    return proposals
