"""Sources and sinks: table reads, raw line parsing, console and Kafka I/O."""
