"""DataFrame operators: decoding, change folding, windows, scans, merges."""
