-- Five indicators on one scale.
-- uses: satisfaction_kpis
SELECT
    unnest(['csat', 'nps', 'share_positive', 'share_neutral', 'share_negative']) AS indicator,
    unnest([1, 2, 3, 4, 5]) AS position,
    coalesce(unnest([csat, nps / 100, share_positive, share_neutral, share_negative]), 0) AS value
FROM satisfaction_kpis
