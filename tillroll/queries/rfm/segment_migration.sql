-- Moves between the segments at the cutoff and those of today.
-- uses: earlier_segments, rfm_user_features
SELECT *, users / sum(users) OVER (PARTITION BY from_segment) AS share_of_from
FROM (
    SELECT earlier.user_segment AS from_segment, today.user_segment AS to_segment, count(*) AS users
    FROM rfm_user_features AS today
    LEFT JOIN earlier_segments AS earlier USING (user_id)
    GROUP BY ALL
)
