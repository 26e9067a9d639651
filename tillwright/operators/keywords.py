"""Exact BM25 keyword search (Robertson and Zaragoza, 2009) that avoids a full query-document join on each term.

Weights are positive, so a document in a query's top k is also in the top k for the terms they share, among
all documents containing those terms. Short documents and short queries have few term subsets, so the top
documents are computed once per subset, and each query merges the lists for its own subsets.

If the document or the query is long, the pair is scored only if it can reach the k-th score found that way.
Documents with the same common terms and weights tie unless they share a rarer term with the query, so only
the lowest ids among them can make the top k. Common terms generate only those documents as candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import top_k_per_group
from tillwright.session import size_tasks_for_rows
from tillwright.sources.scratch import materialize

# Term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Queries and documents with up to this many distinct terms are exploded into term subsets. Affects performance only.
MAX_SHORT_QUERY_TERMS = 4
MAX_SHORT_DOCUMENT_TERMS = 12

# Weights are summed as fixed-point integers, which is order-independent, so equal weights give equal scores.
_UNITS_PER_MILLIONTH = 10**8


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens, each a maximal run of Unicode letters, marks and numbers."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), F.lower
    )


def build_inverted_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index from documents with a unique ``id`` and a ``text``.

    Returns one row per ``word`` and ``id``, with the BM25 ``weight`` and the document frequency ``n_texts``.
    """
    tokenized = documents.select("id", tokenize("text").alias("words")).withColumn(
        "length", F.size("words")
    )
    n_docs, avg_length = (
        tokenized.filter(F.col("length") > 0).agg(F.count("*"), F.avg("length")).first()
    )
    postings = (
        tokenized.select("id", "length", F.explode("words").alias("word"))
        .groupBy("word", "id", "length")
        .count()
    )
    doc_freqs = postings.groupBy("word").agg(F.count("*").alias("n_texts"))
    doc_freq = F.col("n_texts")
    term_freq = F.col("count")
    idf = F.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / F.lit(avg_length))
    weight = idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    return lookup_join(postings, doc_freqs, "word").select(
        "word", "id", weight.alias("weight"), doc_freq
    )


def search_top_k(
    queries: DataFrame, index: DataFrame, k: int, n_common: int = 12
) -> DataFrame:
    """Return the ``rank``, ``id`` and ``score`` of the top ``k`` documents for each distinct ``search``.

    A score is the sum of the weights of the query's distinct terms, rounded to six decimals; ties go to the
    lower id. The ``n_common`` terms that would generate the most query-document pairs are treated as common,
    which affects performance only.
    """
    queries = materialize(
        queries.select("search", _distinct_terms("search").alias("terms"))
    )
    query_terms = queries.select(F.explode("terms").alias("word"))
    postings = lookup_join(
        index.dropna(subset="id"), query_terms.groupBy("word").count(), "word"
    )
    n_terms = F.size("terms")
    n_subsets = F.when(
        n_terms <= MAX_SHORT_QUERY_TERMS, F.pow(2, n_terms).cast("long") - 1
    ).otherwise(n_terms)
    total_subsets, max_subset_size = queries.agg(
        F.sum(n_subsets), F.max(F.when(n_terms <= MAX_SHORT_QUERY_TERMS, n_terms))
    ).first()

    with size_tasks_for_rows(
        index.sparkSession,
        k * (total_subsets or 0) + 2**MAX_SHORT_QUERY_TERMS * index.count(),
    ):
        scaled_weight = (
            F.col("weight").cast("decimal(18,14)") * (10**6 * _UNITS_PER_MILLIONTH)
        ).cast("long")
        weights = (
            postings.repartition("id")
            .groupBy("id", "word")
            .agg(F.sum(scaled_weight).alias("units"))
        )
        documents = materialize(
            weights.groupBy("id").agg(_collect_sorted("word", "units").alias("terms"))
        )
        top_k = materialize(
            _top_k_by_term_subsets(queries, documents, k, max_subset_size or 1)
        )

        pair_counts = postings.select(
            "word", (F.col("n_texts") * F.col("count")).alias("n_pairs")
        ).distinct()
        common_terms = [
            row.word
            for row in pair_counts.orderBy(F.desc("n_pairs"), "word").take(n_common)
        ]
        long_matches = materialize(
            _collect_top_candidates(
                _score_long_matches(top_k, documents, k, common_terms), "search", k
            )
        )

    joined = top_k.join(long_matches.toDF("search", "further"), "search")
    merged = _deduplicate_candidates(
        joined.select("search", F.concat("offers", "further").alias("offers")), k
    )
    top_k = top_k.join(long_matches, "search", "left_anti").unionByName(merged)
    ranked = top_k.select("search", F.posexplode("offers").alias("place", "offer"))
    score = -F.col("offer.minus_score") / 1e6
    return ranked.select(
        "search", (F.col("place") + 1).alias("rank"), "offer.id", score.alias("score")
    )


def _distinct_terms(text_col: str) -> Column:
    return F.sort_array(F.array_distinct(tokenize(text_col)))


def _collect_sorted(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _negated_score(scaled_score: Column) -> Column:
    """Round a fixed-point score half up to millionths and negate it so that the highest sorts first."""
    millionths = F.call_function(
        "div", scaled_score + _UNITS_PER_MILLIONTH // 2, F.lit(_UNITS_PER_MILLIONTH)
    )
    return (-millionths).alias("minus_score")


def _collect_top_candidates(scores: DataFrame, key: str, k: int) -> DataFrame:
    """Collect each key's top ``k`` documents into a sorted ``offers`` array."""
    top_k = top_k_per_group(scores, [key], ["minus_score", "id"], k)
    return top_k.groupBy(key).agg(_collect_sorted("minus_score", "id").alias("offers"))


def _deduplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate each query's ``offers`` by id, keeping the highest score, and return the top ``k`` in order."""
    ids = F.col("offers.id")
    positions = F.transform(
        F.slice(F.array_distinct(ids), 1, k),
        lambda doc_id: F.array_position(ids, doc_id).cast("int"),
    )
    deduplicated = F.transform(
        positions, lambda position: F.element_at("offers", position)
    )
    return candidates.withColumn("offers", F.sort_array("offers")).withColumn(
        "offers", deduplicated
    )


def _explode_term_subsets(
    df: DataFrame, max_terms: int, max_subset_size: int
) -> tuple[DataFrame, list[Column]]:
    """Explode ``terms`` into one row per non-empty subset of up to ``max_subset_size`` terms.

    Also returns one column per term position, which is null if that term is not in the subset.
    Rows with more than ``max_terms`` terms produce only single-term subsets.
    """
    n_terms = F.size("terms")
    groups = F.when(n_terms <= max_terms, F.array("terms")).otherwise(
        F.transform("terms", lambda term: F.array(term))
    )
    grouped = df.filter(n_terms > 0).withColumn("terms", F.explode(groups))
    subsets = grouped.withColumn(
        "chosen", F.expr("explode(sequence(1, shiftleft(1, size(terms)) - 1))")
    )
    term_cols = [
        F.expr(f"if(getbit(chosen, {i}) = 1, get(terms, {i}), null)")
        for i in range(max_terms)
    ]
    return subsets.filter(F.bit_count("chosen") <= max_subset_size), term_cols


def _top_k_by_term_subsets(
    queries: DataFrame, documents: DataFrame, k: int, max_subset_size: int
) -> DataFrame:
    """Return each query's top ``k`` as ``offers``. If document or query is long, only their best shared term counts."""
    doc_subsets, doc_terms = _explode_term_subsets(
        documents, MAX_SHORT_DOCUMENT_TERMS, max_subset_size
    )
    subset_key = F.concat_ws(" ", *(term["word"] for term in doc_terms)).alias("words")
    scores = doc_subsets.select(
        subset_key,
        "id",
        _negated_score(sum(F.zeroifnull(term["units"]) for term in doc_terms)),
    )
    query_subsets, query_terms = _explode_term_subsets(
        queries, MAX_SHORT_QUERY_TERMS, max_subset_size
    )
    query_subsets = query_subsets.select(
        "search", F.concat_ws(" ", *query_terms).alias("words")
    )
    # Spark estimates the exploded subsets at the size of their source rows and would otherwise broadcast them.
    top_by_subset = _collect_top_candidates(scores, "words", k).hint("shuffle_hash")
    candidates = lookup_join(query_subsets, top_by_subset, "words").repartition(
        "search"
    )
    return _deduplicate_candidates(
        candidates.groupBy("search").agg(
            F.flatten(F.collect_list("offers")).alias("offers")
        ),
        k,
    )


def _score_long_matches(
    top_k: DataFrame, documents: DataFrame, k: int, common_terms: list[str]
) -> DataFrame:
    """Score multi-term matches that can still reach the top ``k``, where the document or the query is long.

    Query terms are ordered with common terms first, and a document is retrieved by the last one it contains.
    Its weight for that term plus the maximum weights of the preceding terms must reach the ``k``-th score.
    """
    is_common = F.col("word").isin(common_terms)
    terms = _distinct_terms("search")
    postings = documents.select(
        "id",
        (F.size("terms") > MAX_SHORT_DOCUMENT_TERMS).alias("long_text"),
        F.inline("terms"),
    )
    max_weights = postings.groupBy("word", "long_text").agg(
        F.max("units").cast("double").alias("ceiling")
    )
    threshold = (-F.zeroifnull(F.get("offers", k - 1)["minus_score"]) - 1) * float(
        _UNITS_PER_MILLIONTH
    )
    query_terms = top_k.select("search", threshold.alias("bar"), terms.alias("words"))
    query_terms = query_terms.withColumn(
        "long_search", F.size("words") > MAX_SHORT_QUERY_TERMS
    ).withColumn("word", F.explode("words"))
    query_terms = lookup_join(query_terms, max_weights, "word").filter(
        F.col("long_search") | F.col("long_text")
    )
    term_window = Window.partitionBy("search", "long_text").orderBy(
        ~is_common, "ceiling", "word"
    )
    min_weight = F.col("bar") - F.sum("ceiling").over(
        term_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    query_terms = query_terms.withColumn("needed", min_weight).filter(
        "ceiling >= needed"
    )
    query_terms = materialize(
        query_terms.select("search", "word", "long_text", "needed")
    )

    common_postings = postings.filter(is_common)
    # Two independent 64-bit hashes fingerprint a set of weighted terms without collecting it.
    hash_exprs = {
        f"hash_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "word", "units"))
        for seed in (1, 2)
    }
    fingerprints = common_postings.groupBy("id").agg(
        *(expr.alias(name) for name, expr in hash_exprs.items())
    )
    pruned_common = common_postings.join(
        top_k_per_group(fingerprints, list(hash_exprs), ["id"], k), "id", "left_semi"
    )
    candidate_postings = postings.filter(~is_common).unionByName(pruned_common)

    candidates = (
        lookup_join(candidate_postings, query_terms, ["word", "long_text"])
        .filter("units >= needed")
        .select("search", "id")
    )
    matches = (
        candidates.distinct()
        .withColumn("word", F.explode(terms))
        .join(postings, ["word", "id"])
    )
    return matches.groupBy("search", "id").agg(
        _negated_score(F.sum(F.col("units").cast("decimal(19,0)")))
    )
