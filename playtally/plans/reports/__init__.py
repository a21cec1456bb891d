"""The six standard reports, the pipeline that runs them together, and diagnostics for tuning them."""
