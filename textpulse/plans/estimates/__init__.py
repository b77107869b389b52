"""Approximate queries using sketches and samples, for cases where exact computation is too expensive."""
