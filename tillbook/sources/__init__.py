"""Readers for input tables and order documents, and storage for results."""
