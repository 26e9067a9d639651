WITH dates AS (
    SELECT snapshot_date AS newer, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS older
    FROM (SELECT DISTINCT snapshot_date FROM stock_snapshots)
    QUALIFY older IS NOT NULL
), new_rows AS (
    SELECT newer, product_id, warehouse, shelf, on_hand FROM dates JOIN stock_snapshots ON snapshot_date = newer
), old_rows AS (
    SELECT newer, product_id, warehouse, shelf, on_hand FROM dates JOIN stock_snapshots ON snapshot_date = older
)
SELECT newer AS snapshot_date, product_id, warehouse, shelf, on_hand, change, count(*) AS n_rows
FROM (
    SELECT *, 'added' AS change FROM (FROM new_rows EXCEPT ALL FROM old_rows)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_rows EXCEPT ALL FROM new_rows)
)
GROUP BY ALL
