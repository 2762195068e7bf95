"""Relevance-ranked sales search, with word segmentation for scripts written without spaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    expr,
    isnull,
    length,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
)

from storepulse.operators.keyed import join_aggregated
from storepulse.operators.ordered import with_rank
from storepulse.plans.search import PAGE_ORDER
from storepulse.session import materialize

UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
UNSPACED_RUN_PATTERN = f"[{UNSPACED_SCRIPTS}]+"
SPACED_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]]+"

# A standalone run counts as a word if it has at most SHORT_RUN_LENGTH characters
# or appears on its own in at least MIN_NAMES distinct product names.
SHORT_RUN_LENGTH = 4
MIN_NAMES = 2

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def _extract_text_runs(df: DataFrame, text_col: str) -> DataFrame:
    pattern = lit(f"{UNSPACED_RUN_PATTERN}|{SPACED_WORD_PATTERN}")
    return df.withColumn(
        "run", explode(regexp_extract_all(lower(text_col), pattern, 0))
    )


def build_dictionary(df: DataFrame, text_col: str) -> DataFrame:
    """Build a dictionary of ``word`` rows from unspaced-script runs that are already delimited in the text."""
    runs = _extract_text_runs(df, text_col).filter(
        col("run").rlike(UNSPACED_RUN_PATTERN)
    )
    doc_freqs = runs.groupBy(col("run").alias("word")).agg(
        count_distinct(text_col).alias("names")
    )
    return doc_freqs.filter(
        f"length(word) > 1 AND (length(word) <= {SHORT_RUN_LENGTH} OR names >= {MIN_NAMES})"
    ).select("word")


def find_dictionary_matches(runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per occurrence of a dictionary ``word`` in ``run``, with offsets [``start``, ``stop``).

    Candidate substrings are limited to the lengths of dictionary words with the same first character.
    The lookup is a join, so there is no limit on dictionary size or word length.
    """
    words = dictionary.select("word").distinct()
    lengths_by_initial = words.selectExpr(
        "left(word, 1) AS initial", "length(word) AS size"
    ).distinct()
    start_positions = runs.select(
        "*", posexplode(split("run", "")).alias("start", "initial")
    ).join(lengths_by_initial, "initial")
    candidates = start_positions.selectExpr(
        *runs.columns,
        "start",
        "start + size AS stop",
        "substring(run, start + 1, size) AS word",
    )
    return join_aggregated(
        candidates.filter("stop <= length(run)"), words, "word", "left_semi"
    )


def tokenize(
    df: DataFrame, text_col: str, dictionary: DataFrame, thorough: Column | bool = False
) -> DataFrame:
    """Tokenize ``text_col`` into one row per lowercase ``word``.

    An unspaced run yields all dictionary matches, including overlapping ones, plus the character
    bigrams they do not fully cover. Rows where ``thorough`` is true also yield all unigrams and
    bigrams, so a product name matches regardless of how the keyword is segmented.
    """
    runs = _extract_text_runs(df, text_col)
    needs_segmentation = col("run").rlike(UNSPACED_RUN_PATTERN) & (length("run") > 1)
    matches = find_dictionary_matches(
        runs.filter(needs_segmentation).select("run").distinct(),
        dictionary.filter("length(word) > 1"),
    )
    match_spans = matches.groupBy("run").agg(
        collect_list(struct("start", "stop")).alias("listed")
    )
    runs_with_spans = join_aggregated(runs, match_spans, "run", "left").withColumn(
        "listed", coalesce("listed", array())
    )

    def ngram_spans(size: int) -> Column:
        return expr(
            f"transform(sequence(0, length(run) - {size}), at -> struct(at AS start, at + {size} AS stop))"
        )

    def is_covered(position: Column) -> Column:
        return exists(
            "listed",
            lambda span: (span["start"] <= position) & (position < span["stop"]),
        )

    uncovered_bigrams = F.filter(
        ngram_spans(2),
        lambda bigram: ~(is_covered(bigram["start"]) & is_covered(bigram["start"] + 1)),
    )
    spans = array_union(
        "listed",
        when(lit(thorough), concat(ngram_spans(1), ngram_spans(2))).otherwise(
            uncovered_bigrams
        ),
    )
    tokens = transform(
        spans,
        lambda span: substring("run", span["start"] + 1, span["stop"] - span["start"]),
    )
    return runs_with_spans.select(
        *df.columns,
        explode(when(needs_segmentation, tokens).otherwise(array("run"))).alias("word"),
    )


def rank_sales_by_relevance(
    sales: DataFrame, searches: DataFrame, extra_words: DataFrame | None = None
) -> DataFrame:
    """Rank the sales on each search's date by the BM25 score of their product name against the keyword.

    A sale must match at least one query term; a blank keyword returns all sales with score 0. The
    dictionary is built from product names and extended with the ``word`` rows of ``extra_words``.
    """
    product_names = materialize(sales.select("dt", "sku_name").dropna().distinct())
    dictionary = build_dictionary(product_names, "sku_name")
    if extra_words is not None:
        dictionary = dictionary.union(extra_words.select(lower(trim("word"))))
    keywords = searches.selectExpr(
        "search_id", "search_date AS dt", "keyword AS sku_name"
    )
    texts = product_names.unionByName(keywords, allowMissingColumns=True)
    terms = tokenize(texts, "sku_name", dictionary, thorough=isnull("search_id"))
    terms = materialize(terms.groupBy(*texts.columns, "word").count())

    scores = _compute_bm25_scores(
        terms.filter("search_id IS NULL"), terms.filter("search_id IS NOT NULL")
    )
    blank_searches = searches.filter(~coalesce("keyword", lit("")).rlike(r"\S"))
    zero_scores = blank_searches.selectExpr(
        "search_id", "search_date AS dt", "0D AS score", "0L AS matched_words"
    )
    matched_sales = join_aggregated(sales, scores, ["dt", "sku_name"]).unionByName(
        sales.join(zero_scores, "dt")
    )
    ranked = with_rank(
        matched_sales, ["search_id"], [desc("score"), *PAGE_ORDER], "relevance_rank"
    )
    return ranked.select(
        "search_id", "relevance_rank", "score", "matched_words", *sales.columns
    )


def _compute_bm25_scores(doc_terms: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Compute BM25 for each product name and search that share a term, using each date's names as the corpus."""
    postings = doc_terms.drop("search_id")
    doc_lengths = postings.groupBy("dt", "sku_name").agg(F.sum("count").alias("length"))
    corpus_stats = doc_lengths.groupBy("dt").agg(
        count("*").alias("names"), avg("length").alias("usual_length")
    )
    doc_freqs = postings.groupBy("dt", "word").agg(count("*").alias("holders"))
    query_term_stats = (
        query_terms.select("search_id", "dt", "word")
        .join(doc_freqs, ["dt", "word"])
        .join(corpus_stats, "dt")
    )

    idf = log1p((col("names") - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = 1 - BM25_B + BM25_B * col("length") / col("usual_length")
    term_score = (
        idf * col("count") * (BM25_K1 + 1) / (col("count") + BM25_K1 * length_norm)
    )
    hits = postings.join(query_term_stats, ["dt", "word"]).join(
        doc_lengths, ["dt", "sku_name"]
    )
    # Round so that floating-point summation order cannot break ties.
    return hits.groupBy("search_id", "dt", "sku_name").agg(
        F.round(F.sum(term_score), 9).alias("score"), count("*").alias("matched_words")
    )
