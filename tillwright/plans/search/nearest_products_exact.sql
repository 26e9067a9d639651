WITH usable AS (
    SELECT kind, id, embedding::DOUBLE[] AS vector
    FROM (
        SELECT 'search' AS kind, query_id AS id, embedding FROM search_vectors
        UNION ALL
        SELECT 'product', product_id, embedding FROM products
    )
    WHERE len(embedding) = 64
      AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), pairs AS (
    SELECT s.id AS query_id, p.id AS product_id, round(list_cosine_similarity(s.vector, p.vector), 6) AS similarity
    FROM usable s, usable p
    WHERE s.kind = 'search' AND p.kind = 'product'
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, product_id)::INTEGER AS rank,
       product_id, similarity
FROM pairs
QUALIFY rank <= 10
