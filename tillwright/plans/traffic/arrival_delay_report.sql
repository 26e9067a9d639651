WITH lags AS (
    SELECT received_at, greatest(epoch_us(max(ts) OVER earlier) - epoch_us(ts), 0) / 1e6 AS lag_seconds
    FROM (SELECT DISTINCT * FROM activity_log WHERE ts <= received_at)
    WINDOW earlier AS (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT received_at::DATE AS received_date, count(*) AS n_events,
       count(*) FILTER (lag_seconds > 0) AS n_out_of_order,
       count(*) FILTER (lag_seconds > 60) AS n_over_1m,
       count(*) FILTER (lag_seconds > 600) AS n_over_10m,
       count(*) FILTER (lag_seconds > 3600) AS n_over_1h,
       count(*) FILTER (lag_seconds > 86400) AS n_over_1d,
       max(lag_seconds) AS max_lag_seconds
FROM lags
GROUP BY received_date
