"""Sources and sinks: uploaded CSV lines, message logs and streams, synthetic records."""
