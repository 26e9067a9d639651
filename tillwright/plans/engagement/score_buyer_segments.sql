WITH purchases AS (
    SELECT DISTINCT event_id, user_id, ts, amount, (amount < 0) IS NOT TRUE AS is_sale
    FROM activity_log
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
), buyers AS (
    SELECT user_id, max(ts) FILTER (is_sale) AS last_sale, count(*) FILTER (is_sale) AS n_sales,
           coalesce(sum(amount), 0) AS total
    FROM purchases
    GROUP BY user_id
    HAVING n_sales > 0
), graded AS (
    SELECT user_id, last_sale, n_sales, total::DOUBLE AS spend,
           (1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY n_sales) - 1) // count(*) OVER ())::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INT AS spend_score
    FROM buyers
)
SELECT *, concat(recency_score, frequency_score, spend_score) AS segment FROM graded
