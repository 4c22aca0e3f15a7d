"""Relational building blocks: compaction, cleaning rules, data rules."""
