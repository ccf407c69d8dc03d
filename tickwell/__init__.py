"""tickwell: PySpark jobs for a daily market-data stack."""
