"""Training datasets, classifiers, and model evaluation, persistence, scoring and explainability."""
