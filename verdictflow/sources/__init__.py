"""Table readers, topic readers and sinks."""
