-- What crawl_outages returns, stated plainly for DuckDB. The tests compare the two.
WITH tries AS (
    SELECT
        run_id,
        url,
        date_trunc('minute', started_at) AS minute,
        status IS NULL OR status = 429 OR status >= 500 AS failed
    FROM (SELECT DISTINCT * FROM fetch_log)
),
minutes AS (
    SELECT
        run_id,
        minute,
        count(DISTINCT url) AS n,
        count(DISTINCT url) FILTER (failed) AS f,
        f >= 0.4::DOUBLE * n AS bad
    FROM tries
    GROUP BY run_id, minute
),
rated AS (
    SELECT
        *,
        (sum(if(bad, 0, f)) OVER run + 1) / (sum(if(bad, 0, n)) OVER run + 2) AS normal_rate,
        max(minute) FILTER (bad) OVER earlier AS last_bad
    FROM minutes
    WINDOW
        run AS (PARTITION BY run_id),
        earlier AS (run ORDER BY minute ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
),
stretches AS (
    SELECT
        *,
        sum(f) FILTER (NOT bad) OVER stretch AS failing,
        sum(n) FILTER (NOT bad) OVER stretch AS tried
    FROM rated
    WINDOW stretch AS (PARTITION BY run_id, last_bad)
),
breaks AS (
    SELECT
        *,
        failing * ln(greatest(failing, 1) / (0.4 * tried))
            + (tried - failing) * ln(greatest(tried - failing, 1) / (0.6 * tried)) AS surprise,
        minute - last_bad > INTERVAL 15 MINUTE OR (NOT bad AND surprise >= -ln(0.05)) AS is_break
    FROM stretches
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY run_id ORDER BY minute) AS period
    FROM breaks
),
periods AS (
    SELECT run_id, min(minute) AS first_minute, max(minute) AS last_minute, normal_rate
    FROM numbered
    WHERE bad
    GROUP BY run_id, period, normal_rate
),
totals AS (
    SELECT
        periods.*,
        count(DISTINCT url) AS urls,
        count(DISTINCT url) FILTER (failed) AS failed_urls,
        count(*) AS attempts,
        count(*) FILTER (failed) AS failures
    FROM periods JOIN tries USING (run_id)
    WHERE minute BETWEEN first_minute AND last_minute
    GROUP BY ALL
)
SELECT *
FROM totals
WHERE failed_urls > normal_rate * urls
    AND failed_urls * ln(failed_urls / (normal_rate * urls))
        + (urls - failed_urls) * ln(greatest(urls - failed_urls, 1) / ((1 - normal_rate) * urls))
        >= -ln(1e-5)
