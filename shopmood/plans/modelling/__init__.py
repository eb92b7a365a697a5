"""Jobs that split customers, prepare predictors, and train and apply models."""
