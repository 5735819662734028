"""Reusable DataFrame transforms: normalisation, change detection, de-duplication,
dense ids, subscription coverage, graph algorithms, sketches and validation."""
