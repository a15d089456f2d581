"""Analyst and dashboard reports. Each takes `Cases`, backed by record tables or a warehouse."""
