-- All five segments in display order, with null measures for an empty one.
-- uses: rfm_user_features
SELECT user_segment, display_order::BIGINT AS display_order, users, user_share, monetary, return_rate
FROM (
    VALUES ('高价值活跃用户', 1), ('新用户/潜力用户', 2), ('一般用户', 3), ('沉睡/低价值用户', 4), ('高价值流失预警', 5)
) AS segments(user_segment, display_order)
LEFT JOIN (
    SELECT
        user_segment,
        count(*) AS users,
        count(*) / (SELECT count(*) FROM rfm_user_features) AS user_share,
        coalesce(sum(monetary), 0) AS monetary,
        avg(return_rate) AS return_rate
    FROM rfm_user_features
    GROUP BY user_segment
) USING (user_segment)
