SELECT received_at::DATE AS delivery_date, allowance_sec,
    count(*) FILTER (played_at BETWEEN received_at - to_seconds(allowance_sec) AND received_at)
        AS timely_rows,
    count(*) AS total_rows, timely_rows / total_rows AS timely_share
FROM incoming_plays,
    unnest([10, 60, 600, 3600, 21600, 86400, 259200, 604800]) AS allowances(allowance_sec)
GROUP BY delivery_date, allowance_sec
