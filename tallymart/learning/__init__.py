"""Models trained on conformed invoice lines. Predictions include their holdout outcomes for evaluation."""
