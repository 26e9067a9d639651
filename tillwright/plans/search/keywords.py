"""Keyword search for visitor queries, using an inverted index of product titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.errors import JobError
from tillwright.functions import strict_json as json
from tillwright.operators.keywords import search_top_k, build_inverted_index
from tillwright.sources.scratch import materialize, temporary_steps
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table

TITLE_INDEX = Table(
    "title_words", "word string, id bigint, weight double, n_texts bigint"
)
RANKINGS = Table(
    "search_rankings", "search_text string, rank int, product_id bigint, score double"
)
UNANSWERED = Table("unanswered_searches", "search_text string")


def extract_search_queries(activity: DataFrame) -> DataFrame:
    """Extract the distinct query strings from the 'q' field of search event payloads into a ``search`` column."""
    # Explode blocks predicate pushdown, which would otherwise reparse the payload for every reference to members.
    members = F.explode(F.array(json.parse_members(F.col("props")))).alias("members")
    payloads = activity.filter(F.col("event_type") == "search").select(members)
    query_values = payloads.select(
        json.get_member(F.col("members"), "q").alias("value")
    ).distinct()
    return query_values.select(json.as_string(F.col("value")).alias("search")).dropna()


@temporary_steps()
def search_products_by_keyword(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    reuse_index: bool = False,
) -> DataFrame:
    """Build an inverted index of product titles, and rank the most relevant products for every search query.

    Relevance is scored with BM25. Queries that share no term with any title go to ``unanswered_searches``.
    With ``reuse_index``, the existing index in ``output_dir`` is searched without being rebuilt.
    """
    store = TableStore(spark, output_dir)
    if reuse_index and not store.progress.get("indexed"):
        raise JobError(f"there is no word index at {store.root}")
    queries = materialize(
        extract_search_queries(read_table(spark, data_dir, "activity_log"))
    )
    with store.transaction() as tx:
        if not reuse_index:
            titles = (
                read_table(spark, data_dir, "products")
                .select("product_id", "title")
                .toDF("id", "text")
            )
            tx.replace(TITLE_INDEX, build_inverted_index(titles))
            tx.progress["indexed"] = True
        tx.replace(
            RANKINGS,
            search_top_k(queries, tx.read(TITLE_INDEX), k).toDF(*RANKINGS.struct.names),
        )
        tx.replace(
            UNANSWERED,
            queries.toDF("search_text").join(
                tx.read(RANKINGS), "search_text", "left_anti"
            ),
        )
    store.retire(RANKINGS)
    store.retire(UNANSWERED)
    return store.read(RANKINGS)
