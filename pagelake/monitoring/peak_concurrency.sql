-- What peak_concurrency returns, stated plainly for DuckDB. The tests compare the two.
WITH attempts AS (
    SELECT DISTINCT
        attempt_id,
        epoch_us(started_at) AS start_us,
        start_us + 1000 * elapsed_ms::BIGINT AS end_us
    FROM fetch_log
    WHERE elapsed_ms > 0
),
starts AS (
    SELECT a.attempt_id, make_timestamp(a.start_us) AS started_at, count(*) AS in_flight
    FROM attempts a JOIN attempts b ON b.start_us <= a.start_us AND a.start_us < b.end_us
    GROUP BY ALL
)
SELECT
    date_trunc('minute', started_at) AT TIME ZONE 'UTC' AS minute_start,
    count(*) AS started,
    max(in_flight) AS peak_in_flight,
    first(started_at ORDER BY in_flight DESC, started_at) AT TIME ZONE 'UTC' AS peak_at
FROM starts
GROUP BY minute_start
