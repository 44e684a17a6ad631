"""Multi-step jobs that write output: loads, merges, deletes, reports and exports."""
