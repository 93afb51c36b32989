"""Models that impute missing values in the directory and prioritise listings for review.

Each job saves its model under `models/` in the lake, scores with the saved model, and writes
holdout evaluation metrics under `audit/`.
"""
