"""Table loads, whole-model jobs, audits and reports."""
