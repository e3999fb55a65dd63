"""Record linkage jobs for exploring, profiling and clustering scored pairs of person records."""
