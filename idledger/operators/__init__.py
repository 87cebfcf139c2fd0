"""Table operators: collect, batching and numbering, ledger rewrites, envelopes, dispatch, clusters."""
