"""Reusable DataFrame operators: current rows, sequences, checks, changes."""
