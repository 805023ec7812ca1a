"""Column expressions shared by the jobs: identifiers, hashes, text profiles, JSON rules."""
