"""Traffic metrics: time-based aggregates, anomalies, arrival delays and page load times."""
