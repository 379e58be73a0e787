"""DataFrame operators: surrogate keys, merges, load cursors and data-quality primitives."""
