"""Predefined queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries only wire tables and settings to operators and jobs. Those that write output take a `location`,
which defaults to a temporary directory that is removed when the application exits. The `.sql` file
next to a query is a DuckDB reference implementation, and the tests compare the two results.
"""
