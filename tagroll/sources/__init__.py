"""Sources and sinks: stored tables, topic records, JSON codecs and writers."""
