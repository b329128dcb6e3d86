"""Column expressions: null sentinels, tokenisers, hashed buckets, split hashes."""
