"""Operators that prepare text corpora, web pages and embeddings for training
language models: filtering, near-duplicate removal, mixing, sharding, packing,
archives and nearest-neighbour search.

Nothing else in the library imports this package. :mod:`daymart.llm.jobs`
applies each operator, with the parameters a production run uses, to a folder
of tables."""
