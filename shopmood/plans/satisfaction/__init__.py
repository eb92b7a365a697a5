"""Jobs that report satisfaction, overall and by segment."""
