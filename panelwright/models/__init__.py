"""Training, tuning, validation and explanation of random forest, logistic regression and lasso models."""
