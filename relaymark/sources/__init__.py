"""Readers for topics, lookup stores and consumer positions."""
