"""Column expressions used by every job: decoding, keys and verdicts."""
