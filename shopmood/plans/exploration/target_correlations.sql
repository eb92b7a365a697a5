-- Columns by their signed correlation with the score.
-- uses: correlation_matrix
SELECT column_a AS column_name, r, row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, column_a)::INT AS corr_rank
FROM correlation_matrix
WHERE column_b = 'cust_review_mean'
