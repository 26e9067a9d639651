WITH RECURSIVE subtree(category_id, member_id) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT s.category_id, c.category_id FROM subtree s JOIN categories c ON c.parent_id = s.member_id
), rooted(category_id, root_id, depth) AS (
    SELECT category_id, category_id, 0 FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT c.category_id, root_id, depth + 1 FROM rooted r JOIN categories c ON c.parent_id = r.category_id
)
SELECT s.category_id, root_id, depth, count(DISTINCT member_id) AS n_categories,
       count(DISTINCT p.product_id) AS n_products,
       coalesce(sum(amount) FILTER (member_id = s.category_id), 0)::DOUBLE AS own_revenue,
       coalesce(sum(amount), 0)::DOUBLE AS tree_revenue
FROM subtree s
LEFT JOIN rooted r ON r.category_id = s.category_id
LEFT JOIN products p ON p.category_id = member_id
LEFT JOIN (SELECT DISTINCT * FROM activity_log WHERE event_type = 'purchase') a ON a.product_id = p.product_id
GROUP BY s.category_id, root_id, depth
