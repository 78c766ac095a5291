"""Column-building helpers and attachment text extractors."""
