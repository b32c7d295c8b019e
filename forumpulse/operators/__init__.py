"""DataFrame-to-DataFrame steps of the log pipeline, composable with ``DataFrame.transform``."""
