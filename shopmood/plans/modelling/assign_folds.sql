-- Contiguous folds of the training customers.
-- uses: temporal_split
SELECT customer_id, row_number() OVER by_key AS position,
    (ntile(5) OVER by_key - 1)::INT AS fold_of_5, (ntile(3) OVER by_key - 1)::INT AS fold_of_3
FROM temporal_split
WHERE split = 'train'
WINDOW by_key AS (ORDER BY customer_id)
