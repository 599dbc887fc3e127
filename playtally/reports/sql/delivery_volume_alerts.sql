WITH calendar AS (
    SELECT source_no, unnest(generate_series(min(delivery_date),
        (SELECT max(delivery_date) FROM plays), INTERVAL 1 DAY))::DATE AS delivery_date
    FROM plays GROUP BY source_no
),
counts AS (SELECT source_no, delivery_date, count(*) AS delivered FROM plays GROUP BY ALL),
volumes AS (
    SELECT source_no, delivery_date, coalesce(delivered, 0) AS row_count,
        (SELECT median(earlier.delivered) FROM counts AS earlier
            WHERE earlier.source_no = calendar.source_no
                AND calendar.delivery_date - earlier.delivery_date BETWEEN 1 AND 7) AS usual_rows
    FROM calendar LEFT JOIN counts USING (source_no, delivery_date)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < usual_rows / 2 THEN 'low'
    WHEN row_count > usual_rows * 2 THEN 'high' ELSE 'normal' END AS status
FROM volumes
