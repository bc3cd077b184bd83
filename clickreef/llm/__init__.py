"""Operators that turn logged text into language-model training data."""
