"""Reusable DataFrame operators: temporal joins, sequences, summaries, trends."""
