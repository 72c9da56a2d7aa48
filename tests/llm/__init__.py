"""Tests for the corpus operators. All texts, names, numbers and secrets in them are synthetic."""
