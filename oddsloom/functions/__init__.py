"""Column expressions. Malformed input returns null regardless of the session's ANSI mode and time zone."""
