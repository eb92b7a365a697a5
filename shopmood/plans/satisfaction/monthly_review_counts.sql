-- All and satisfied customers per month of their last review.
-- uses: period_satisfaction_counts
SELECT period_start AS review_month, customers, satisfied FROM period_satisfaction_counts WHERE period_kind = 'month'
