"""The claims jobs composed from the generic operators."""
