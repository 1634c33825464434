-- Each user's expected orders within 30, 60 and 90 days under the published BG/NBD estimates.
-- uses: purchase_summary
WITH cases AS (
    SELECT *, days / (alpha + t_obs + days) AS z, a + b + x - 1 AS c
    FROM (
        SELECT
            *, unnest([30, 60, 90]) AS days,
            0.243::DOUBLE AS r, 4.414::DOUBLE AS alpha, 0.793::DOUBLE AS a, 2.426::DOUBLE AS b
        FROM purchase_summary
    )
), terms AS (
    SELECT
        c, z,
        product((a + b - 1 - r + k) * (a - 1 + k) / ((c + k) * (k + 1)) * z) OVER (PARTITION BY c, z ORDER BY k) AS term
    FROM (SELECT *, unnest(range(ceil(-35 / ln(z))::BIGINT)) AS k FROM (SELECT DISTINCT r, a, b, c, z FROM cases))
)
SELECT
    user_id, days,
    c / (a - 1) * (1 - pow(1 - z, a - 1) * series)
    / if(x = 0, 1, 1 + a / (b + x - 1) * exp(least((r + x) * ln((alpha + t_obs) / (alpha + t_x)), 700))) AS orders
FROM cases
JOIN (SELECT c, z, 1 + sum(term) AS series FROM terms GROUP BY ALL) USING (c, z)
