WITH RECURSIVE passes AS (
    SELECT 0 AS pass, source_label AS source, amount FROM accepted_history
    UNION ALL
    SELECT pass + 1, source, amount
    FROM passes
    WHERE pass < 10
    WINDOW same_source AS (PARTITION BY source)
    QUALIFY abs(ln(amount) - avg(ln(amount)) OVER same_source)
            <= 3 * stddev_pop(ln(amount)) OVER same_source + 1e-12
),
measured AS (
    SELECT pass, source, count(*) AS n, avg(ln(amount)) AS mean, stddev_pop(ln(amount)) AS spread
    FROM passes
    GROUP BY ALL
)
SELECT source, max(n) AS transactions, min(n) AS kept, (count(DISTINCT n) - 1)::INT AS rounds,
       arg_max(exp(mean - 3 * spread), pass) AS low_amount,
       arg_max(exp(mean + 3 * spread), pass) AS high_amount
FROM measured
GROUP BY source
