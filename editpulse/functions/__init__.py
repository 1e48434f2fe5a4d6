"""Column functions: event time, channel names, JSON messages and user-name rules."""
