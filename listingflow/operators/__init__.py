"""Reusable DataFrame operators: last-write-wins, reports, data quality,
history, sketches, message packing and price learning."""
