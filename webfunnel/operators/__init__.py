"""DataFrame operators: hits, sessions, rollups, audits and analyses."""
