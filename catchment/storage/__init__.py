"""Job state persisted between runs: the job folder, offset ledger, state tables and run log."""
