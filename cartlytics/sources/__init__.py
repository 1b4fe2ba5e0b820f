"""Sources and sinks: the event archive, CSV staging, feature files and the cart table."""
