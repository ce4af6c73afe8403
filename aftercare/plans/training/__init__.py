"""Training, comparison and packaging of the random forest and logistic regression models."""
