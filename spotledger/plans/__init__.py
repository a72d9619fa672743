"""Pipeline runs: apply steps to a warehouse, report results and resume after an interruption."""
