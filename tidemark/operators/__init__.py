"""DataFrame-to-DataFrame operators: windows, offsets, ledger, commits, replay and checks."""
