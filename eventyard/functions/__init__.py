"""Column expressions shared by the operators: JSON checks, fingerprints, ids and time."""
