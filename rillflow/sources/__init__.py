"""Inputs: recorded tables, topic streams and the behaviour generator."""
