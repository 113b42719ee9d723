"""Column expressions: the message wire format and acceptance limits."""
