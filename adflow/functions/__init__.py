"""Column expressions shared by the operators: identities, times, labels and parsing helpers."""
