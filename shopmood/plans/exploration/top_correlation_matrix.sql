-- The correlations among the 15 columns most related to the score.
-- uses: correlation_matrix
WITH ranked AS (
    SELECT column_a AS name, row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, column_a)::INT AS place
    FROM correlation_matrix WHERE column_b = 'cust_review_mean' QUALIFY place <= 15
)
SELECT column_a, column_b, a.place AS rank_a, b.place AS rank_b, r
FROM correlation_matrix JOIN ranked AS a ON column_a = a.name JOIN ranked AS b ON column_b = b.name
