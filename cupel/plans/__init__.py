"""Pipeline jobs that read stored input, apply operators and write lakehouse tables."""
