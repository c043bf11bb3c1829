"""Column-level building blocks: keys, calendar parts, classifiers, strict
casts and exact grouped statistics."""
