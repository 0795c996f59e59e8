"""DataFrame operators for decoding, transforming, batching and counting records."""
