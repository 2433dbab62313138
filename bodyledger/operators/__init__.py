"""DataFrame-to-DataFrame operators of the warehouse, per subject across a cohort."""
