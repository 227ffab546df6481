"""Ready-to-run jobs that read a folder of stored tables and compose the operators."""
