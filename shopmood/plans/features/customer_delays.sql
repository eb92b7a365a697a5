-- Each customer's mean delay and very late rows.
-- uses: behaviour_rows
SELECT customer_id, coalesce(avg(delay), 0) AS avg_delivery_delay, count(*) FILTER (delay > 3) AS late_delivery_count
FROM behaviour_rows
GROUP BY customer_id
