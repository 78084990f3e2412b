"""Topic modelling for review comments.

Comments are too short for LDA, which relies on the word distribution within each document. Instead,
topics are the communities of a term co-occurrence graph, so the number of topics is determined by
the data.
"""

import unicodedata

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    expr,
    posexplode,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.text import words
from tillhouse.operators.communities import detect_communities
from tillhouse.operators.joins import enrich
from tillhouse.operators.ordering import add_running_totals, top_per_group
from tillhouse.plans.lake import Catalog
from tillhouse.plans.views import is_low_score
from tillhouse.runtime.workspace import materialize

NUM_TOP_TERMS = 8

# Co-occurrence window: the maximum distance between two terms within a clause.
NEIGHBOURHOOD = 3

# Split comments into clauses on punctuation, line breaks and the Portuguese "e" ("and").
_CLAUSE_DELIMITER = r"(?i)[.,;!?\r\n]+|\se\s"


def find_topics(reviews: DataFrame, min_lift: float = 1.0) -> DataFrame:
    """Return one row per topic in the silver review messages, with top terms and rating metrics.

    Topics are numbered from 1 by size; a higher ``min_lift`` gives more, narrower topics. A review
    counts once for each topic it mentions, or under ``topic_no`` 0 if it mentions none.
    ``low_share`` is the share of 1-2 star reviews, and ``low_lift`` is its ratio to that share over
    all comments: above 1, the topic is associated with low scores.
    """
    clauses = materialize(_split_into_clauses(reviews.where("has_comment")))
    comments = clauses.where("statement_no = 0").select("review_id", "score", "is_low")
    mentions = clauses.selectExpr("*", "posexplode(terms) AS (place, term)")
    cooccurrences = mentions.selectExpr(
        "term",
        f"explode(slice(terms, place + 2, {NEIGHBOURHOOD})) AS other",
        "1L AS weight",
    )
    topics = detect_communities(cooccurrences.where("term != other"), min_lift).toDF(
        "term", "theme"
    )
    terms = materialize(
        mentions.groupBy("term")
        .agg(expr("count(*) AS mentions"), expr("count_if(is_low) AS complaints"))
        .join(topics, "term")
    )
    topic_mentions = enrich(mentions, terms, "term", ["theme"], how="inner").select(
        "review_id", "theme"
    )
    ratings = (
        comments.join(topic_mentions.distinct(), "review_id", "left")
        .groupBy("theme")
        .agg(
            expr("count(*) AS review_count"),
            expr("avg(score) AS mean_score"),
            expr("avg(int(is_low)) AS low_share"),
        )
    )
    has_topic = expr("int(theme IS NOT NULL)")
    topic_order = [has_topic, desc("review_count"), "theme"]
    negative_terms = terms.where("2 * complaints > mentions")
    overall_low_share = comments.selectExpr("avg(int(is_low))").scalar()
    return (
        add_running_totals(ratings, topic_order, {"topic_no": has_topic})
        .join(_get_top_terms(terms, "mentions", "top_terms"), "theme", "left")
        .join(
            _get_top_terms(negative_terms, "complaints", "complaint_terms"),
            "theme",
            "left",
        )
        .fillna("", ["top_terms", "complaint_terms"])
        .select(
            col("topic_no").cast("int"),
            "top_terms",
            "complaint_terms",
            *ratings.columns[1:],
        )
        .withColumn("low_lift", try_divide("low_share", overall_low_share))
    )


def review_topics(
    spark: SparkSession, data_dir: str, min_lift: float = 1.0
) -> DataFrame:
    """Return the topics in review comments and their association with low scores."""
    return find_topics(Catalog(spark, data_dir).read("clean_reviews"), min_lift)


def _split_into_clauses(reviews: DataFrame) -> DataFrame:
    """Return one row per distinct clause of a review, with ``terms`` and the validated ``score``."""
    clause_array = array_distinct(split("review_comment_message", _CLAUSE_DELIMITER))
    clauses = reviews.select(
        "review_id",
        when(is_low_score().isNotNull(), col("review_score")).alias("score"),
        is_low_score().alias("is_low"),
        posexplode(clause_array).alias("statement_no", "statement"),
    )
    stop_words = [
        unicodedata.normalize("NFKD", word).encode("ascii", "ignore").decode()
        for word in StopWordsRemover.loadDefaultStopWords("portuguese")
    ]
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=stop_words, caseSensitive=True
    )
    tokenized = clauses.withColumn("words", words("statement"))
    return remover.transform(tokenized).drop("statement", "words")


def _get_top_terms(terms: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Return each topic's top terms by ``count_col`` as a comma-separated string."""
    top_terms = top_per_group(
        terms, ["theme"], [desc(count_col), "term"], NUM_TOP_TERMS, "rank"
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))
    return top_terms.groupBy("theme").agg(
        array_join(sorted_terms["term"], ", ").alias(output_col)
    )
