"""Column expressions: hashing, repeatable draws, encryption, detectors, time."""
