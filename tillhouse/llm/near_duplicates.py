"""Cluster near-duplicate documents with an exact Jaccard similarity join on word n-grams.

Most documents are pruned before the join because too many of their shingles are unique to them.
The rest are deduplicated by shingle set, so exact duplicates are never compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.expressions import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    filter_singleton_keys,
)
from tillhouse.llm.set_join import JaccardThreshold, find_connecting_edges
from tillhouse.llm.shingles import extract_shingles
from tillhouse.operators.components import connected_components
from tillhouse.runtime.workspace import Materializer, materialize, working_tables

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Oversampling factor: check this multiple of the number of shingles needed to prune a document.
PRUNING_MARGIN = 1.5


def similarity_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` for every row.

    Two rows are connected if the Jaccard similarity of their shingle sets is at least
    ``min_percent``. Each connected component is identified by its smallest ID. Texts that are null
    or have no words never match. Rows with a null or duplicate ID are treated as ordinary
    documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    threshold = JaccardThreshold(min_percent)
    texts = select_keyed_texts(docs)
    shingles = extract_shingles(spark, "text", width)
    with working_tables(spark) as materializer:
        unshared_counts = materializer(
            _count_unshared_shingles(texts, shingles, threshold)
        )
        shingled_docs = materializer(
            _with_candidate_sets(
                join_on_row_key(texts, unshared_counts), shingles, threshold
            )
        )
        singletons = shingled_docs.where("digest IS NULL").withColumn(
            "component_id", col("doc_id")
        )
        clustered = _assign_components(
            shingled_docs.where("digest IS NOT NULL"), threshold, materializer, boundary
        )
        columns = [*ROW_KEY, "n_shingles", "component_id"]
        return materialize(
            singletons.select(*columns).unionByName(clustered.select(*columns))
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`similarity_groups` component, unchanged.

    Duplicate rows are kept once. If all IDs in a component are null, one row is kept per distinct
    text.
    """
    representatives = similarity_groups(docs, width, min_percent).where(
        "doc_id <=> component_id"
    )
    retained_docs = join_on_row_key(docs, representatives.select(*ROW_KEY), "left_semi")
    has_duplicates = (
        not representatives.groupBy(*ROW_KEY).count().where("count > 1").isEmpty()
    )
    return (
        retained_docs.dropDuplicates(["doc_id", "text"])
        if has_duplicates
        else retained_docs
    )


def _count_unshared_shingles(
    texts: DataFrame, shingles: Column, threshold: JaccardThreshold
) -> DataFrame:
    """Compute a lower bound on the number of shingles unique to each row.

    All rows sample the same hash range, so every counted shingle is guaranteed to be unique.
    Underestimating is safe: the row just goes through the join instead of being pruned.
    """
    is_sampled = pmod("shingle", lit(100)) < PRUNING_MARGIN * (100 - threshold.percent)
    postings = texts.select(*ROW_KEY, explode(shingles).alias("shingle")).where(
        is_sampled
    )
    return (
        filter_singleton_keys(postings, "shingle")
        .groupBy(*ROW_KEY)
        .agg(expr("count(*) unshared"))
    )


def _with_candidate_sets(
    texts: DataFrame, shingles: Column, threshold: JaccardThreshold
) -> DataFrame:
    """Assign row IDs, and populate ``elements`` and ``digest`` for rows that could have a match."""
    size = F.size("elements").cast("long")
    is_candidate = (size > 0) & threshold.possible(size - zeroifnull("unshared"), size)
    digest_parts = (F.hex(xxhash64(lit(seed), "elements")) for seed in (1, 2))
    return texts.withColumn("elements", shingles).select(
        *ROW_KEY,
        monotonically_increasing_id().alias("row_id"),
        size.alias("n_shingles"),
        when(is_candidate, concat_ws("-", *digest_parts)).alias("digest"),
        when(is_candidate, col("elements")).alias("elements"),
    )


def _assign_components(
    candidates: DataFrame,
    threshold: JaccardThreshold,
    materializer: Materializer,
    boundary: int | None,
) -> DataFrame:
    digest_groups = materializer(
        candidates.groupBy("digest").agg(
            expr("min(row_id) set_id"), expr("min(doc_id) first_id")
        )
    )
    shingle_sets = candidates.selectExpr(
        "row_id AS set_id", "n_shingles AS size", "elements"
    )
    distinct_sets = materializer(
        shingle_sets.join(digest_groups, "set_id", "left_semi")
    )
    edges = find_connecting_edges(distinct_sets, threshold, materializer, boundary)

    roots = connected_components(edges).toDF("set_id", "root")
    groups_with_roots = materializer(
        digest_groups.join(roots, "set_id", "left").withColumn(
            "root", coalesce("root", "set_id")
        )
    )
    # Join materialized tables so AQE can split skew from a huge component or duplicate group.
    component_ids = materializer(
        groups_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    digest_components = materializer(
        groups_with_roots.join(component_ids, "root").select("digest", "component_id")
    )
    return candidates.join(digest_components, "digest")
