"""Sources and sinks: the input directory, result tables, topics and the hosted language service."""
