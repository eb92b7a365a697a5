"""Customer splits, feature preprocessing, and model training, tuning and inference with MLlib."""
