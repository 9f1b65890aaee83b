"""Table builds: roster, activity, fact tables, metrics, composites, audits and reports."""
