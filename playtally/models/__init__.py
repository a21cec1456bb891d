"""Models trained on listening data, using DataFrames for features and MLlib for fitting."""
