"""Test suite for the library. All orders, customers and rates that the tests build are synthetic."""
