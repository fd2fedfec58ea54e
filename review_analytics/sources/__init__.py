"""Sources and sinks: archives, JSON lines, the keyed store and the JSON store."""
