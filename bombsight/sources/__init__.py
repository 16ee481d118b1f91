"""Sources and sinks: table loading, the review topic, and the review table."""
