"""Jobs assembled from a source, stages and sinks, in code or from a JSON configuration."""
