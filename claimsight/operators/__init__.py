"""Generic DataFrame operators used by the claims jobs."""
