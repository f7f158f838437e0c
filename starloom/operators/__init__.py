"""Reusable DataFrame operators: latest row per key, surrogate keys, checks, profiling, sinks."""
