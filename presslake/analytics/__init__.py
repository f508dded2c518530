"""Sentiment analytics by state, desk, person, subject and time period."""
