"""Output writers. Each output is a directory of self-contained shards written by parallel tasks."""
