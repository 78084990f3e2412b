"""Batch jobs that build, validate, update and publish stored tables."""
