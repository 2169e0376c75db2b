-- Per arrival day: rows, null times, late rows.
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS rows,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 86400000000) AS late_1d,
    count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) > 7 * 86400000000) AS late_7d,
    min(ts) AS oldest_ts
FROM download_events GROUP BY 1
