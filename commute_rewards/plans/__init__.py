"""Jobs that write: ingest, snapshots, ledger updates, publishing and the gated run."""
