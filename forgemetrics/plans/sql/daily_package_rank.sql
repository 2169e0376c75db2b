-- Ten most downloaded packages per day.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), daily AS (
    SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM counted GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY downloads DESC, name ASC) AS rank FROM daily
)
SELECT date, CAST(rank AS INTEGER) AS rank, name, downloads FROM r WHERE rank <= 10
