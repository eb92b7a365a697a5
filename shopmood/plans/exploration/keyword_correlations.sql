-- The correlations among columns whose names relate to satisfaction.
-- uses: correlation_matrix
SELECT * FROM correlation_matrix
WHERE regexp_matches(
    COLUMNS('^column_'), 'satisfaction|satisfecho|insatisfecho|review|score|sentiment|espera|wait|delay|delivery'
)
