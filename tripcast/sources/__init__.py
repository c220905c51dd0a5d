"""Readers and writers: raw tables, landing bucket, provider responses,
landed objects and the fact, dimension and mart sinks."""
