"""Quality checks for data that feature engineering and scoring would otherwise silently drop, duplicate or impute."""
