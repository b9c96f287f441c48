"""Classifier evaluation on unseen mail, and hyperparameter tuning."""
