"""Operators that clean, de-duplicate, label and pack text for training language models."""
