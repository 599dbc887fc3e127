WITH $play_views
SELECT source_no, (delivery_date - date)::INT AS delay_days, count(*) AS listen_count,
    count(*) FILTER (EXISTS (FROM clean_plays AS earlier
        WHERE earlier.user_id = p.user_id AND earlier.track_id = p.track_id
            AND earlier.listen_time = p.listen_time AND earlier.delivery_date < p.delivery_date))
        AS resent_count,
    sum(count(*)) OVER (PARTITION BY source_no ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY source_no) AS cumulative_share
FROM clean_plays AS p GROUP BY source_no, delay_days
