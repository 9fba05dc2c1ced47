"""Sources and sinks: topic messages, flat and nested exports, the raw archive."""
