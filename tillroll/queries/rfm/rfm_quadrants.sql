-- Each buyer against the medians of order count and spend.
-- uses: rfm_metrics
SELECT
    *,
    coalesce(frequency > median_frequency, false) AS high_frequency,
    coalesce(monetary > median_monetary, false) AS high_monetary
FROM (
    SELECT *, median(frequency) OVER () AS median_frequency, median(monetary) OVER () AS median_monetary
    FROM (SELECT user_id, frequency, round(monetary, 2) AS monetary FROM rfm_metrics)
)
