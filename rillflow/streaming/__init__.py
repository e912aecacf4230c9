"""Live jobs: Structured Streaming queries from topic streams to the sinks."""
