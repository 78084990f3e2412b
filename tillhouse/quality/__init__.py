"""Data quality rules, the check suite for the lake, and the check runner."""
