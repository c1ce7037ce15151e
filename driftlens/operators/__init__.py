"""Operators: profiles, drift comparisons, alerts, evaluation, text and ordering."""
