"""Prediction and imputation models for values not available in the register."""
